-- uses: input_values
-- The rank-sum form of the area, in which tied values share their mean rank.
WITH ranked AS (
    SELECT
        feature,
        target,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM input_values
    WHERE split = 'train'
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 8))
)
SELECT
    feature,
    count(*) AS n,
    (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0)
        AS roc_auc
FROM ranked
GROUP BY feature
