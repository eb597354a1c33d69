-- uses: clean_bars
-- Walks each series once, keeping a decayed sum of the values and of their weights. `gap` counts
-- the rows since the last close, so that the means repeat exactly over missing closes.
WITH RECURSIVE series AS MATERIALIZED (
    SELECT symbol, list(ts ORDER BY ts) AS times, list(close ORDER BY ts) AS closes
    FROM clean_bars
    GROUP BY symbol
),
walk (symbol, position, ts, gap, sum12, weight12, sum26, weight26, sum9, weight9) AS (
    SELECT symbol, 0, NULL::TIMESTAMP, 1, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0 FROM series
    UNION ALL
    SELECT
        symbol,
        position + 1,
        next_ts,
        if(x IS NULL, gap + 1, 1),
        if(x IS NULL, sum12, x + sum12 * pow(11 / 13, gap)) AS s12,
        if(x IS NULL, weight12, 1 + weight12 * pow(11 / 13, gap)) AS w12,
        if(x IS NULL, sum26, x + sum26 * pow(25 / 27, gap)) AS s26,
        if(x IS NULL, weight26, 1 + weight26 * pow(25 / 27, gap)) AS w26,
        if(w12 = 0, 0, s12 / w12 - s26 / w26 + sum9 * (8 / 10)),
        if(w12 = 0, 0, 1 + weight9 * (8 / 10))
    FROM (
        SELECT walk.*, times[position + 1] AS next_ts, closes[position + 1] AS x
        FROM walk JOIN series USING (symbol)
        WHERE position < len(times)
    )
)
SELECT
    symbol,
    ts,
    sum12 / nullif(weight12, 0) AS ewm_12,
    sum26 / nullif(weight26, 0) AS ewm_26,
    ewm_12 - ewm_26 AS macd,
    sum9 / nullif(weight9, 0) AS macd_signal,
    macd - macd_signal AS macd_hist
FROM walk
WHERE position > 0
