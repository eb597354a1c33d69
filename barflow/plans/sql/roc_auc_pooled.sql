-- uses: scored_forecasts
-- The area comes from the rank sum, in which tied scores share their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scored_forecasts
    WINDOW by_score AS (PARTITION BY model_name ORDER BY p_up)
)
SELECT
    model_name,
    count(*) FILTER (target = 1) AS n_up,
    count(*) FILTER (target = 0) AS n_down,
    (avg(mean_rank) FILTER (target = 1) - (n_up + 1) / 2) / nullif(n_down, 0) AS roc_auc
FROM ranked
GROUP BY model_name
