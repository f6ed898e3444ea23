SELECT filter_id, season, count(*) AS record_count, sum(area) AS total_area,
    100 * record_count / sum(count(*)) OVER whole AS record_pct,
    100 * total_area / nullif(sum(sum(area)) OVER whole, 0) AS area_pct
FROM passing
WHERE season IS NOT NULL AND area IS NOT NULL
GROUP BY filter_id, season
WINDOW whole AS (PARTITION BY filter_id)
