-- uses: clean_bars
WITH returns AS (
    SELECT
        symbol,
        ts,
        close / nullif(lag(close, 1) OVER series, 0) - 1 AS return_1d,
        close / nullif(lag(close, 2) OVER series, 0) - 1 AS return_2d,
        close / nullif(lag(close, 5) OVER series, 0) - 1 AS return_5d,
        close / nullif(lag(close, 10) OVER series, 0) - 1 AS return_10d,
        close / nullif(lag(close, 20) OVER series, 0) - 1 AS return_20d
    FROM clean_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
)
SELECT
    *,
    if(count(return_1d) OVER last5 = 5, sum(return_1d) OVER last5, NULL) AS return_cumsum_5d,
    if(count(return_1d) OVER last10 = 10, sum(return_1d) OVER last10, NULL) AS return_cumsum_10d
FROM returns
WINDOW
    last5 AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING),
    last10 AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING)
