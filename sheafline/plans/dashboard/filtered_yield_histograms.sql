WITH ranges AS (
    SELECT filter_id, count(*) AS n, if(min(crop_yield) = max(crop_yield), 0.5, 0) AS margin,
        min(crop_yield) - margin AS lo, max(crop_yield) + margin AS hi, (hi - lo) / 40 AS width
    FROM passing
    WHERE crop_yield IS NOT NULL
    GROUP BY filter_id
),
counted AS (
    SELECT filter_id, least(39, floor(40 * (crop_yield - lo) / (hi - lo))) AS bin_no,
        count(crop_yield) AS found
    FROM passing JOIN ranges USING (filter_id)
    GROUP BY ALL
)
SELECT filter_id, bin_no::INT AS bin_no, lo + bin_no * width AS bin_low,
    bin_low + width AS bin_high, coalesce(found, 0) AS record_count,
    record_count / (n * width) AS density
FROM (SELECT *, unnest(range(40)) AS bin_no FROM ranges)
LEFT JOIN counted USING (filter_id, bin_no)
