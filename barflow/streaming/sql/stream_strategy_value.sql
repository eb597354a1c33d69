-- uses: backtest_ledger, backtest_summary
SELECT model_name, symbol, ts AS last_ts, signal, strategy_value, trades
FROM backtest_ledger JOIN backtest_summary USING (model_name, symbol)
QUALIFY ts = max(ts) OVER (PARTITION BY model_name, symbol)
