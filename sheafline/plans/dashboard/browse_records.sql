WITH searches AS (
    SELECT search_id, trim(row_filter) AS row_filter,
        lower(regexp_replace(coalesce(search_text, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS pattern,
        coalesce(page_no, 1) AS page_no, coalesce(page_size, 20) AS page_size
    FROM record_searches
),
matches AS (
    SELECT search_id, list(record_id ORDER BY record_id) AS ids
    FROM searches
    JOIN tidy
        ON CASE row_filter WHEN 'cleaned' THEN gaps = 0 WHEN 'missing' THEN gaps > 0 ELSE true END
        AND TRY(regexp_matches(lower(concat(crop, ' ', state, ' ', season)), pattern))
    GROUP BY search_id
)
SELECT search_id, page_no, page_size, coalesce(len(ids), 0) AS total,
    greatest(1, ceil(total / page_size))::BIGINT AS total_pages,
    coalesce(ids, [])[(page_no - 1) * page_size + 1 : page_no * page_size] AS record_ids
FROM searches LEFT JOIN matches USING (search_id)
WHERE page_no >= 1 AND page_size >= 1 AND TRY(regexp_matches('', pattern)) IS NOT NULL
