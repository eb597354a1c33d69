-- uses: lagged_returns
SELECT
    symbol,
    ts,
    if(count(r) OVER last5 = 5, stddev_samp(r) OVER last5, NULL) AS volatility_5d,
    if(count(r) OVER last10 = 10, stddev_samp(r) OVER last10, NULL) AS volatility_10d,
    if(count(r) OVER last20 = 20, stddev_samp(r) OVER last20, NULL) AS volatility_20d
FROM (SELECT symbol, ts, return_1d AS r FROM lagged_returns)
WINDOW
    last5 AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING),
    last10 AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING),
    last20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
