WITH training AS (
    SELECT * FROM clean_split WHERE split_name = 'train'
),
errors AS (
    SELECT crop_yield, crop_yield - coalesce(mean, (SELECT avg(crop_yield) FROM training)) AS miss
    FROM clean_split
    LEFT JOIN (SELECT crop, avg(crop_yield) AS mean FROM training GROUP BY crop) USING (crop)
    WHERE split_name = 'test'
)
SELECT count(*) AS test_rows, 1 - avg(miss * miss) / nullif(var_pop(crop_yield), 0) AS r2,
    avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae
FROM errors
