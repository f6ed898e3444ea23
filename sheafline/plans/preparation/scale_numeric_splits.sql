WITH cells AS (
    UNPIVOT clean_split ON crop_year, area, annual_rainfall, fertilizer, pesticide
    INTO NAME feature VALUE x
),
training AS (
    SELECT feature, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS deviation,
        min(x) AS low, coalesce(nullif(max(x) - min(x), 0), 1) AS width
    FROM cells
    WHERE split_name = 'train'
    GROUP BY feature
),
scaled AS (
    SELECT record_id, split_name, crop_yield, feature,
        (x - mean) / deviation AS standard, (x - low) / width AS min_max
    FROM cells JOIN training USING (feature)
)
SELECT *
FROM scaled PIVOT (
    first(standard) AS z, first(min_max) AS mm
    FOR feature IN ('crop_year', 'area', 'annual_rainfall', 'fertilizer', 'pesticide')
)
