SELECT filter_id, dimension,
    row_number() OVER (PARTITION BY filter_id, dimension ORDER BY avg(crop_yield) DESC, label)::INT
        AS place,
    label, avg(crop_yield) AS mean_yield, count(*) AS record_count
FROM passing UNPIVOT (label FOR dimension IN (crop, state))
WHERE crop_yield IS NOT NULL
GROUP BY filter_id, dimension, label
QUALIFY place <= 10
