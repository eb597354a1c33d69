-- uses: clean_bars
SELECT
    symbol,
    ts,
    lead(close) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS future_return,
    if(future_return > 0, 1, 0) AS target
FROM clean_bars
