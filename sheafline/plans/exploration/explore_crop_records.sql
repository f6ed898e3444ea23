SELECT if(dimension = 'crop', 'top_crop', dimension) AS section,
    row_number() OVER (PARTITION BY dimension ORDER BY avg(crop_yield) DESC, label)::INT AS place,
    label, avg(crop_yield) AS mean_yield, (SELECT count(*) FROM clean) AS total_records
FROM clean UNPIVOT (label FOR dimension IN (season, crop))
GROUP BY dimension, label
QUALIFY place <= 10 OR dimension = 'season'
