-- uses: clean_bars
WITH frames AS (
    SELECT
        symbol,
        ts,
        close,
        count(close) OVER last20 = 20 AS is_full,
        min(close) OVER last20 = max(close) OVER last20 AS is_flat,
        if(is_flat, 0, stddev_samp(close) OVER last20) AS deviation,
        if(is_flat, close, avg(close) OVER last20) AS mean
    FROM clean_bars
    WINDOW last20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
)
SELECT
    symbol,
    ts,
    if(is_full, mean, NULL) AS bb_middle,
    bb_middle + 2 * deviation AS bb_upper,
    bb_middle - 2 * deviation AS bb_lower,
    (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position
FROM frames
