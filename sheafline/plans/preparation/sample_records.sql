SELECT record_id, row_number() OVER (ORDER BY md5('42:' || record_id))::INT AS place,
    crop, crop_year, season, state, area, annual_rainfall, fertilizer, pesticide, crop_yield
FROM finite_records
QUALIFY place <= 5000
