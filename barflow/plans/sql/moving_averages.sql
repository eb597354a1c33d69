-- uses: clean_bars
WITH means AS (
    SELECT
        symbol,
        ts,
        close,
        if(count(close) OVER last5 = 5, avg(close) OVER last5, NULL) AS ma_5,
        if(count(close) OVER last20 = 20, avg(close) OVER last20, NULL) AS ma_20,
        if(count(close) OVER last50 = 50, avg(close) OVER last50, NULL) AS ma_50
    FROM clean_bars
    WINDOW
        last5 AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING),
        last20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
        last50 AS (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING)
)
SELECT
    * EXCLUDE (close),
    close / nullif(ma_5, 0) AS price_to_ma5,
    close / nullif(ma_20, 0) AS price_to_ma20,
    close / nullif(ma_50, 0) AS price_to_ma50,
    if(ma_5 - ma_20 > 1e-12 * abs(ma_20), 1, 0) AS ma5_ma20_cross,
    if(ma_20 - ma_50 > 1e-12 * abs(ma_50), 1, 0) AS ma20_ma50_cross
FROM means
