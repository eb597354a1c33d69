-- uses: model_dataset
SELECT
    symbol,
    count(*) AS n,
    count(*) FILTER (target = 1) AS n_up,
    count(*) FILTER (target = 0) AS n_down,
    100 * n_up / n AS up_pct,
    100 * n_down / n AS down_pct
FROM model_dataset
GROUP BY symbol
