-- uses: trade_signals, backtest_ledger
WITH marked AS (
    SELECT
        model_name,
        symbol,
        ts,
        s.signal,
        count(*) FILTER (is_trade) OVER track AS spell,
        lead(strategy_return) OVER track AS earned
    FROM backtest_ledger JOIN trade_signals s USING (model_name, symbol, ts)
    WINDOW track AS (PARTITION BY model_name, symbol ORDER BY ts)
)
SELECT
    model_name,
    symbol,
    spell,
    signal,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS n_rows,
    product(1 + coalesce(earned, 0)) - 1 AS spell_return
FROM marked
GROUP BY model_name, symbol, spell, signal
