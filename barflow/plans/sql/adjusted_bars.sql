-- uses: clean_bars
WITH actions AS (
    SELECT
        *,
        if(stock_splits > 0, stock_splits, 1) AS ratio,
        1 - dividends * ratio / last_value(if(close > 0, close, NULL) IGNORE NULLS) OVER earlier
            AS left_over
    FROM clean_bars
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
factors AS (
    SELECT
        *,
        coalesce(product(ratio) OVER later, 1) AS split_factor,
        coalesce(product(if(dividends > 0 AND left_over > 0, left_over, 1)) OVER later, 1)
            / split_factor AS price_factor
    FROM actions
    WINDOW later AS (
        PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT
    symbol,
    ts,
    open * price_factor AS open,
    high * price_factor AS high,
    low * price_factor AS low,
    close * price_factor AS close,
    volume * split_factor AS volume,
    split_factor,
    price_factor
FROM factors
