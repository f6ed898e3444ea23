SELECT record_id,
    CASE WHEN rain >= 1800 AND fertilizer >= 500000 THEN 'intensive'
        WHEN rain < 800 OR fertilizer < 50000 THEN 'arid' ELSE 'balanced' END AS persona_zone,
    CASE WHEN rain >= 1800 AND fertilizer >= 400000 THEN 'intensive'
        WHEN rain < 750 OR fertilizer < 30000 THEN 'arid' ELSE 'balanced' END AS scoring_zone,
    CASE WHEN rain > 1800 THEN 'intensive'
        WHEN rain < 750 THEN 'arid' ELSE 'balanced' END AS advisory_zone,
    CASE WHEN crop_yield > 40 THEN 'intensive'
        WHEN rain < 800 THEN 'arid' ELSE 'balanced' END AS view_zone
FROM (SELECT *, annual_rainfall AS rain FROM clean)
