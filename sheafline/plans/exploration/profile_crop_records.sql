SELECT column_name, true AS is_numeric, count(x) AS present_count,
    count(*) - count(x) AS missing_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM tidy UNPIVOT INCLUDE NULLS (
    x FOR column_name
    IN (crop_year, area, production, annual_rainfall, fertilizer, pesticide, crop_yield)
)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, false AS is_numeric, count(x) AS present_count,
    count(*) - count(x) AS missing_count
FROM tidy UNPIVOT INCLUDE NULLS (x FOR column_name IN (crop, season, state))
GROUP BY column_name
