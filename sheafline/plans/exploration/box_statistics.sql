WITH cells AS (
    SELECT feature, '' AS season, x FROM clean_measures
    UNION ALL
    SELECT 'crop_yield', season, crop_yield FROM clean
),
boxes AS (
    SELECT feature, season, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, 1.5 * (q75 - q25) AS reach
    FROM cells
    GROUP BY feature, season
)
SELECT feature, season, count(*) AS record_count, q25, q50, q75,
    min(x) FILTER (x >= q25 - reach) AS whisker_low,
    max(x) FILTER (x <= q75 + reach) AS whisker_high,
    count(*) FILTER (x < q25 - reach OR x > q75 + reach) AS flier_count
FROM cells JOIN boxes USING (feature, season)
GROUP BY ALL
