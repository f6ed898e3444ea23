WITH filled AS (
    SELECT record_id, feature, median(x) OVER (PARTITION BY feature) AS middle,
        coalesce(x, middle) AS value
    FROM tidy UNPIVOT INCLUDE NULLS (
        x FOR feature IN (
            area, annual_rainfall, fertilizer, pesticide, crop_yield,
            fertilizer_per_ha, pesticide_per_ha
        )
    )
),
spreads AS (
    SELECT feature, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM filled
    GROUP BY feature
),
cells AS (
    SELECT record_id, feature, (value - middle) / if(iqr = 0, 1, iqr) AS value
    FROM filled JOIN spreads USING (feature)
)
SELECT tidy.fertilizer_per_ha, tidy.pesticide_per_ha, wide.*
FROM cells PIVOT (
    first(value) AS scaled FOR feature IN (
        'area', 'annual_rainfall', 'fertilizer', 'pesticide', 'crop_yield',
        'fertilizer_per_ha', 'pesticide_per_ha'
    )
) wide
JOIN tidy USING (record_id)
