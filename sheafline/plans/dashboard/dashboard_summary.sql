WITH names AS (
    SELECT dimension, label, count(*) AS n, avg(crop_yield) AS mean
    FROM tidy UNPIVOT (label FOR dimension IN (crop, season, state))
    GROUP BY ALL
),
kept AS (
    SELECT crop_yield AS x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM tidy
    WHERE crop_yield <= (SELECT quantile_cont(crop_yield, 0.98) FROM tidy)
),
bins AS (
    SELECT bin_no, count(x) AS n, min(x) AS lo, max(x) AS hi
    FROM range(12) numbers(bin_no)
    LEFT JOIN kept ON bin_no = if(lo = hi, 6, least(11, floor(12 * (x - lo) / (hi - lo))))
    GROUP BY bin_no
)
SELECT *
FROM (
    SELECT count(*) AS total_records, sum(gaps)::BIGINT AS missing_values,
        count(*) FILTER (gaps = 0) AS cleaned_records, avg(crop_yield) AS avg_yield,
        avg(annual_rainfall) AS avg_rainfall, sum(area) AS total_area,
        count(DISTINCT crop) AS total_crops, count(DISTINCT state) AS total_states
    FROM tidy
), (
    SELECT list(label ORDER BY n DESC, label) FILTER (dimension = 'season') AS seasons,
        list(n ORDER BY n DESC) FILTER (dimension = 'season') AS season_counts
    FROM names
), (
    SELECT (list(label ORDER BY mean DESC, label) FILTER (dimension = 'crop'))[:10] AS top_crops,
        (list(label ORDER BY mean DESC, label) FILTER (dimension = 'state'))[:8] AS top_states
    FROM names
    WHERE mean IS NOT NULL
), (
    SELECT min(lo) AS hist_low, max(hi) AS hist_high, list(n ORDER BY bin_no) AS yield_counts
    FROM bins
)
