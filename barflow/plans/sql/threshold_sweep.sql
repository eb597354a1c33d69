-- uses: backtest_ledger
WITH signals AS (
    SELECT
        * EXCLUDE (signal),
        CASE WHEN p_up > buy_above THEN 1 WHEN p_up < sell_below THEN -1 ELSE 0 END AS taken,
        lag(taken) OVER (PARTITION BY model_name, symbol, buy_above, sell_below ORDER BY ts) AS held
    FROM (
        SELECT *, unnest([30e-2, 35e-2, 40e-2, 45e-2, 50e-2]) AS sell_below
        FROM (
            SELECT *, unnest([50e-2, 55e-2, 60e-2, 65e-2, 70e-2]) AS buy_above FROM backtest_ledger
        )
    )
),
tracks AS (
    SELECT
        model_name,
        buy_above,
        sell_below,
        100 * (product(1 + coalesce(held * market_return, 0)) - 1) AS strategy_pct,
        count(*) FILTER (taken IS DISTINCT FROM held) AS trades
    FROM signals
    GROUP BY model_name, symbol, buy_above, sell_below
)
SELECT
    model_name,
    buy_above,
    sell_below,
    count(*) AS n_symbols,
    avg(strategy_pct) AS mean_strategy_pct,
    sum(trades)::BIGINT AS trades
FROM tracks
GROUP BY model_name, buy_above, sell_below
