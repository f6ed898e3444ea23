WITH boxes AS (
    SELECT feature, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75, q75 - q25 AS iqr
    FROM clean_measures
    GROUP BY feature
)
SELECT feature, q25, q75, iqr,
    count(*) FILTER (x < q25 - 1.5 * iqr OR x > q75 + 1.5 * iqr) AS outlier_count,
    100 * outlier_count / count(*) AS outlier_pct
FROM clean_measures JOIN boxes USING (feature)
GROUP BY feature, q25, q75, iqr
