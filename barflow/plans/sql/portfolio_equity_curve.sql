-- uses: backtest_ledger
WITH closing AS (
    SELECT
        model_name,
        symbol,
        ts::DATE AS day,
        last(strategy_value ORDER BY ts) AS strategy_value,
        last(market_value ORDER BY ts) FILTER (market_value IS NOT NULL) AS market_value
    FROM backtest_ledger
    GROUP BY ALL
),
carried AS (
    SELECT
        model_name,
        day,
        strategy_value IS NOT NULL AS is_active,
        coalesce(last_value(strategy_value IGNORE NULLS) OVER track, 10000) AS strategy_value,
        coalesce(last_value(market_value IGNORE NULLS) OVER track, 10000) AS market_value
    FROM (SELECT DISTINCT model_name, day FROM closing)
    JOIN (SELECT DISTINCT model_name, symbol FROM closing) USING (model_name)
    LEFT JOIN closing USING (model_name, symbol, day)
    WINDOW track AS (PARTITION BY model_name, symbol ORDER BY day)
)
SELECT
    model_name,
    day,
    count(*) FILTER (is_active) AS n_active,
    sum(strategy_value) AS strategy_value,
    sum(market_value) AS market_value
FROM carried
GROUP BY model_name, day
