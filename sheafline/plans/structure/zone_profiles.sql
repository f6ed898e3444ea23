WITH zoned AS (
    SELECT *,
        CASE WHEN annual_rainfall >= 1800 AND fertilizer >= 400000 THEN 'intensive'
            WHEN annual_rainfall < 750 OR fertilizer < 30000 THEN 'arid'
            ELSE 'balanced' END AS zone_name
    FROM clean
)
SELECT zone_name, feature, count(*) AS record_count,
    100 * count(*) / sum(count(*)) OVER zones AS record_pct, avg(x) AS mean_value,
    (avg(x) - avg(avg(x)) OVER zones) / coalesce(nullif(stddev_samp(avg(x)) OVER zones, 0), 1)
        AS z_score
FROM zoned
UNPIVOT (x FOR feature IN (crop_year, area, annual_rainfall, fertilizer, pesticide, crop_yield))
GROUP BY zone_name, feature
WINDOW zones AS (PARTITION BY feature)
