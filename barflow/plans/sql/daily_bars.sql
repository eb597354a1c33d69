-- uses: clean_bars
SELECT
    symbol,
    b.ts::DATE::TIMESTAMP AS ts,
    first(open ORDER BY b.ts) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY b.ts) FILTER (close IS NOT NULL) AS close,
    try_cast(sum(volume) AS BIGINT) AS volume,
    sum(dividends) AS dividends,
    if(count(stock_splits) > 0, coalesce(product(stock_splits) FILTER (stock_splits > 0), 0), NULL)
        AS stock_splits,
    count(*) AS n_bars
FROM clean_bars b
GROUP BY 1, 2
