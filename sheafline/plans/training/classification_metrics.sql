WITH ranked AS (
    SELECT *,
        rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2
            AS mean_rank
    FROM guessed_labels
)
SELECT count(*) AS test_rows, avg(((probability > 0.5)::INT = label)::INT) AS accuracy,
    (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
    -avg(ln(greatest(if(label = 1, probability, 1 - probability), pow(2, -52)))) AS log_loss
FROM ranked
