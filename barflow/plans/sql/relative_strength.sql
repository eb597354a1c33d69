-- uses: clean_bars
WITH moves AS (
    SELECT
        symbol,
        ts,
        coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) AS move
    FROM clean_bars
)
SELECT
    symbol,
    ts,
    CASE WHEN count(*) OVER last14 = 14 THEN
        100 * avg(greatest(move, 0)) OVER last14 / nullif(avg(abs(move)) OVER last14, 0)
    END AS rsi_14
FROM moves
WINDOW last14 AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
