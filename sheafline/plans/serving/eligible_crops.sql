WITH requests AS (
    SELECT DISTINCT request_id,
        lower(regexp_replace(coalesce(state, 'Punjab'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS state,
        lower(regexp_replace(coalesce(season, 'Kharif'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS season
    FROM farm_requests
    WHERE kind = 'recommend'
),
first_reports AS (
    SELECT crop, lower(state) AS state, lower(season) AS season, min(record_id) AS first_id,
        grouping(lower(state), lower(season)) AS ignored
    FROM tidy
    WHERE crop IS NOT NULL
    GROUP BY crop, ROLLUP (lower(state), lower(season))
),
lists AS (
    SELECT ignored, state, season, list(crop ORDER BY first_id) AS crops
    FROM first_reports
    GROUP BY ALL
)
SELECT request_id,
    CASE ignored WHEN 0 THEN 'state_season' WHEN 1 THEN 'state' ELSE 'any' END AS match_level,
    if(ignored = 3, crops[:15], crops) AS crops
FROM requests r
JOIN lists l ON ignored = 3 OR (l.state = r.state AND (ignored = 1 OR l.season = r.season))
QUALIFY ignored = min(ignored) OVER (PARTITION BY request_id)
