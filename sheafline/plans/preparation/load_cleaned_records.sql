SELECT record_id, crop, crop_year, season, state,
    area, annual_rainfall, fertilizer, pesticide, crop_yield
FROM clean
