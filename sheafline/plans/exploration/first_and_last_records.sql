SELECT side, row_number() OVER (PARTITION BY side ORDER BY record_id)::INT AS place, record_id,
    crop, crop_year, season, state, area, annual_rainfall, fertilizer, pesticide, crop_yield,
    production
FROM (
    (SELECT 'head' AS side, * FROM finite_records ORDER BY record_id LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS side, * FROM finite_records ORDER BY record_id DESC LIMIT 5)
)
