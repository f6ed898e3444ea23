SELECT count(*) AS total_records,
    list(DISTINCT crop ORDER BY crop) AS crops,
    list(DISTINCT state ORDER BY state) AS states,
    list(DISTINCT season ORDER BY season) AS seasons,
    len(crops)::INT AS crops_count, len(states)::INT AS states_count,
    len(seasons)::INT AS seasons_count,
    avg(crop_yield) AS avg_yield, avg(annual_rainfall) AS avg_rainfall, sum(area) AS total_area,
    min(area) AS min_area, max(area) AS max_area,
    min(annual_rainfall) AS min_rainfall, max(annual_rainfall) AS max_rainfall
FROM clean
