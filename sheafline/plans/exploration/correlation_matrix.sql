WITH cells AS (
    UNPIVOT tidy ON crop_year, area, annual_rainfall, fertilizer, pesticide, crop_yield
    INTO NAME feature VALUE x
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_count,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (record_id)
GROUP BY ALL
