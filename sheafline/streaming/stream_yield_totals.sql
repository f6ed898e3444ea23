SELECT crop, state, season, count(*) AS record_count, sum(area) AS total_area,
    avg(crop_yield) AS mean_yield, avg(annual_rainfall) AS mean_rainfall
FROM clean
GROUP BY ALL
