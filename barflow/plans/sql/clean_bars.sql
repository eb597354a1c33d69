-- Each bar once, with NaN and the infinities as null.
SELECT DISTINCT
    symbol,
    ts,
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    volume,
    if(isfinite(dividends), dividends, NULL) AS dividends,
    if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits
FROM price_bars
