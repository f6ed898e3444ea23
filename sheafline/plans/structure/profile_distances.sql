WITH cells AS (
    SELECT state, season, feature,
        x / coalesce(nullif(stddev_pop(x) OVER (PARTITION BY feature), 0), 1) AS scaled
    FROM clean UNPIVOT (x FOR feature IN (crop_year, area, annual_rainfall, fertilizer, pesticide))
),
profiles AS (
    SELECT state, season, feature, avg(scaled) AS mean FROM cells GROUP BY ALL
)
SELECT a.state AS state_a, a.season AS season_a, b.state AS state_b, b.season AS season_b,
    sqrt(sum(pow(a.mean - b.mean, 2))) AS distance
FROM profiles a
JOIN profiles b ON a.feature = b.feature AND (a.state, a.season) < (b.state, b.season)
GROUP BY ALL
