WITH boxes AS (
    SELECT feature, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75,
        1.5 * (q75 - q25) AS reach
    FROM clean_measures
    GROUP BY feature
),
flagged AS (
    SELECT *, record_id IN (
        SELECT record_id FROM clean_measures JOIN boxes USING (feature)
        WHERE x < q25 - reach OR x > q75 + reach
    ) AS is_flagged
    FROM clean
)
SELECT feature, count(*) FILTER (is_flagged) AS flagged_count,
    avg(x) FILTER (NOT is_flagged) AS normal_mean, avg(x) FILTER (is_flagged) AS flagged_mean,
    100 * (flagged_mean - normal_mean) / if(normal_mean = 0, 1, normal_mean) AS deviation_pct
FROM flagged UNPIVOT INCLUDE NULLS (
    x FOR feature IN (area, annual_rainfall, fertilizer_per_ha, pesticide_per_ha, crop_yield)
)
GROUP BY feature
