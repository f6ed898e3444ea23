WITH named AS (
    SELECT record_id, unnest(['Crop_' || crop, 'Season_' || season, 'State_' || state]) AS name
    FROM clean
),
numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY name) - 1)::INT AS position FROM named
)
SELECT record_id, (SELECT max(position) + 1 FROM numbered) AS width,
    list(position ORDER BY position) AS hot_positions,
    list(name ORDER BY position) AS hot_names
FROM numbered
GROUP BY record_id
