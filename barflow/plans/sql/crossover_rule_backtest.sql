-- uses: crossover_states
WITH steps AS (
    SELECT
        symbol,
        rule,
        signal,
        lag(signal) OVER series AS held,
        coalesce(close / nullif(lag(close) OVER series, 0) - 1, 0) AS move
    FROM crossover_states
    WINDOW series AS (PARTITION BY symbol, rule ORDER BY ts)
)
SELECT
    symbol,
    rule,
    100 * (product(1 + coalesce(held, 0) * move) - 1) AS strategy_pct,
    100 * (product(1 + move) - 1) AS buy_hold_pct,
    count(*) FILTER (signal IS DISTINCT FROM held) AS trades
FROM steps
GROUP BY symbol, rule
