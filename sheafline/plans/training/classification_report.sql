WITH tallies AS (
    SELECT class_name, count(*) FILTER (label = class) AS support,
        count(*) FILTER ((probability > 0.5)::INT = class) AS guessed,
        count(*) FILTER ((probability > 0.5)::INT = class AND label = class) AS hits
    FROM guessed_labels, (VALUES (0, 'Standard Yield'), (1, 'High Yield')) classes(class, class_name)
    GROUP BY class_name
),
scores AS (
    SELECT class_name, hits / greatest(guessed, 1) AS precision_score,
        hits / greatest(support, 1) AS recall_score,
        2 * hits / greatest(guessed + support, 1) AS f1_score, support
    FROM tallies
)
SELECT * FROM scores
UNION ALL
SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM scores
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT
FROM scores
