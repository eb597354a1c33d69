-- uses: clean_bars
WITH means AS (
    SELECT
        symbol,
        ts,
        volume,
        lag(volume) OVER (PARTITION BY symbol ORDER BY ts) AS previous,
        if(count(volume) OVER last5 = 5, avg(volume) OVER last5, NULL) AS volume_ma5,
        if(count(volume) OVER last10 = 10, avg(volume) OVER last10, NULL) AS volume_ma10,
        if(count(volume) OVER last20 = 20, avg(volume) OVER last20, NULL) AS volume_ma20
    FROM clean_bars
    WINDOW
        last5 AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING),
        last10 AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING),
        last20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
)
SELECT
    * EXCLUDE (volume, previous),
    volume / nullif(volume_ma5, 0) AS volume_ratio_5d,
    volume / nullif(volume_ma10, 0) AS volume_ratio_10d,
    volume / nullif(volume_ma20, 0) AS volume_ratio_20d,
    volume / nullif(previous, 0) - 1 AS volume_change
FROM means
