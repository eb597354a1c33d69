-- uses: clean_bars, moving_averages
-- One row per bar and pair of moving averages.
SELECT symbol, ts, close, 'ma5_ma20_cross' AS rule, ma5_ma20_cross AS signal,
    ma_5 AS fast_ma, ma_20 AS slow_ma
FROM moving_averages JOIN clean_bars USING (symbol, ts)
UNION ALL
SELECT symbol, ts, close, 'ma20_ma50_cross', ma20_ma50_cross, ma_20, ma_50
FROM moving_averages JOIN clean_bars USING (symbol, ts)
