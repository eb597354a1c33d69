-- uses: scored_forecasts, trade_signals
WITH counts AS (
    SELECT model_name, signal, count(*) AS n, count(*) FILTER (target = 1) AS n_up
    FROM scored_forecasts JOIN trade_signals USING (model_name, symbol, ts)
    GROUP BY model_name, signal
)
SELECT
    *,
    n / sum(n) OVER (PARTITION BY model_name) AS share,
    CASE signal WHEN 1 THEN n_up / n WHEN -1 THEN (n - n_up) / n END AS hit_rate
FROM counts
