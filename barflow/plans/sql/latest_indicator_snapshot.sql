-- uses: clean_bars, lagged_returns, return_volatility, relative_strength, moving_averages
SELECT symbol, ts, close, return_20d, volatility_20d, rsi_14, price_to_ma50
FROM clean_bars
JOIN lagged_returns USING (symbol, ts)
JOIN return_volatility USING (symbol, ts)
JOIN relative_strength USING (symbol, ts)
JOIN moving_averages USING (symbol, ts)
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
