SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY draw)::INT AS place,
    record_id, crop, season, state, annual_rainfall, crop_yield
FROM passing
WHERE annual_rainfall IS NOT NULL AND crop_yield IS NOT NULL
QUALIFY place <= 1500
