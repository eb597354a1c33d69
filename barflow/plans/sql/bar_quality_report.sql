-- uses: clean_bars
SELECT
    symbol,
    (SELECT count(*) FROM price_bars p WHERE p.symbol = b.symbol) AS n_rows,
    count(*) AS n_bars,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) FILTER (high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS n_missing,
    count(*) FILTER (volume = 0) AS n_zero_volume,
    count(*) FILTER (close <= 0) AS n_bad_close,
    count(*) FILTER (high < low) AS n_inverted,
    count(*) < 50 AS too_short
FROM clean_bars b
GROUP BY symbol
