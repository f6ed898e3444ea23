SELECT count(*) AS total_records,
    count(DISTINCT (
        crop, crop_year, season, state, production,
        [if(isnan(x), NULL, x + 0.0)
            FOR x IN [area, annual_rainfall, fertilizer, pesticide, crop_yield]]
    )) AS distinct_records,
    total_records - distinct_records AS duplicate_count
FROM crop_records
