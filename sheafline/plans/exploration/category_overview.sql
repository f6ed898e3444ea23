SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label)::INT AS place,
    label, count(*) AS record_count,
    count(*) OVER (PARTITION BY column_name) AS distinct_values,
    (SELECT count(*) FROM crop_records) AS total_records
FROM crop_records UNPIVOT (label FOR column_name IN (crop, season, state))
GROUP BY column_name, label
QUALIFY place <= 10 OR column_name = 'season'
