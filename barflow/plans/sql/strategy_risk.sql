-- uses: backtest_ledger
WITH falls AS (
    SELECT
        *,
        1 - strategy_cumulative / greatest(max(strategy_cumulative) OVER track, 1) AS strategy_fall,
        1 - market_cumulative / greatest(max(market_cumulative) OVER track, 1) AS market_fall
    FROM backtest_ledger
    WINDOW track AS (PARTITION BY model_name, symbol ORDER BY ts)
)
SELECT
    model_name,
    symbol,
    count(*) FILTER (signal <> 0) / count(*) AS exposure,
    avg(strategy_return) AS mean_return,
    stddev_samp(strategy_return) AS return_std,
    100 * max(strategy_fall) AS strategy_drawdown_pct,
    100 * coalesce(max(market_fall), 0) AS buy_hold_drawdown_pct
FROM falls
GROUP BY model_name, symbol
