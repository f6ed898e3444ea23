WITH known AS (
    SELECT annual_rainfall AS x, min(x) OVER () AS lo, max(x) OVER () AS hi,
        crop_yield >= (SELECT median(crop_yield) FROM tidy) AS is_high
    FROM tidy
    WHERE crop_yield IS NOT NULL AND annual_rainfall IS NOT NULL
)
SELECT if(lo = hi, 1, greatest(1, least(15, ceil(15 * (x - lo) / (hi - lo)))))::INT AS bin_no,
    lo + (bin_no - 0.5) * (hi - lo) / 15 AS midpoint,
    count(*) AS record_count, avg(is_high::INT) AS high_rate
FROM known
GROUP BY bin_no, lo, hi
