WITH ranges AS (
    SELECT feature, count(*) AS n, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi, (hi - lo) / 30 AS width
    FROM clean_measures
    GROUP BY feature
),
counted AS (
    SELECT feature, least(29, floor(30 * (x - lo) / (hi - lo))) AS bin_no, count(*) AS found
    FROM clean_measures JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT feature, bin_no::INT AS bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
    coalesce(found, 0) AS record_count, record_count / (n * width) AS density
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
LEFT JOIN counted USING (feature, bin_no)
