SELECT filter_id, record_id, crop, crop_year, season, state,
    area, annual_rainfall, fertilizer, pesticide, crop_yield
FROM passing
WHERE coalesce(search_text, '') = ''
    OR TRY(regexp_matches(crop, search_text, 'i'))
    OR TRY(regexp_matches(state, search_text, 'i'))
