-- uses: trade_signals, backtest_ledger
SELECT
    model_name,
    symbol,
    count(*) AS n_rows,
    100 * (last(strategy_cumulative ORDER BY ts) - 1) AS strategy_pct,
    100 * (last(market_cumulative ORDER BY ts) - 1) AS buy_hold_pct,
    strategy_pct - buy_hold_pct AS outperformance,
    count(*) FILTER (is_trade) AS trades
FROM backtest_ledger JOIN trade_signals USING (model_name, symbol, ts)
GROUP BY model_name, symbol
