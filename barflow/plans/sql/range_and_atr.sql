-- uses: clean_bars
WITH ranges AS (
    SELECT
        symbol,
        ts,
        (high - low) / nullif(close, 0) AS high_low_range,
        greatest(high - low, abs(high - lag(close) OVER series), abs(low - lag(close) OVER series))
            AS true_range
    FROM clean_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
)
SELECT *, if(count(true_range) OVER last14 = 14, avg(true_range) OVER last14, NULL) AS atr_14
FROM ranges
WINDOW last14 AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
