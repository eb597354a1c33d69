-- The newest version of each updated bar, with NaN and the infinities as null.
SELECT
    symbol,
    ts,
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    volume,
    if(isfinite(dividends), dividends, NULL) AS dividends,
    if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits,
    update_id,
    fetched_at
FROM bar_updates
WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, update_id DESC) = 1
