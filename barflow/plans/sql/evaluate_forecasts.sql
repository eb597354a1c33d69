-- uses: scored_forecasts
-- The area comes from the rank sum, in which tied scores share their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scored_forecasts
    WINDOW by_score AS (PARTITION BY model_name, symbol ORDER BY p_up)
)
SELECT
    model_name,
    symbol,
    count(*) AS n,
    count(*) FILTER (target = 0 AND prediction = 0) AS tn,
    count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn,
    count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    avg(hit) AS accuracy,
    (avg(mean_rank) FILTER (target = 1) - (fn + tp + 1) / 2) / nullif(tn + fp, 0) AS roc_auc
FROM ranked
GROUP BY model_name, symbol
