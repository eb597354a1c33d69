-- uses: backtest_summary
SELECT
    model_name,
    row_number() OVER (
        PARTITION BY model_name ORDER BY round(outperformance, 6) DESC, symbol
    )::INTEGER AS rank,
    symbol,
    strategy_pct,
    buy_hold_pct,
    outperformance,
    trades
FROM backtest_summary
WHERE outperformance IS NOT NULL
QUALIFY rank <= 20
