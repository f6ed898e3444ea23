SELECT filter_id, count(record_id) AS record_count, avg(crop_yield) AS mean_yield,
    avg(annual_rainfall) AS mean_rainfall, sum(area) AS total_area,
    100 - 100 * avg(gaps) / 9 AS completeness_pct
FROM dashboard_filters LEFT JOIN passing USING (filter_id)
GROUP BY filter_id
