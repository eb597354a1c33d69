-- uses: forecast_outcomes, trade_signals
WITH returns AS (
    SELECT
        model_name,
        symbol,
        ts,
        target,
        prediction,
        s.p_up,
        close,
        signal,
        close / nullif(lag(close) OVER (PARTITION BY model_name, symbol ORDER BY ts), 0) - 1
            AS market_return,
        previous_signal * market_return AS strategy_return
    FROM trade_signals s JOIN forecast_outcomes USING (model_name, symbol, ts)
)
SELECT
    *,
    if(market_return IS NULL, NULL, product(1 + market_return) OVER track) AS market_cumulative,
    product(1 + coalesce(strategy_return, 0)) OVER track AS strategy_cumulative,
    10000 * market_cumulative AS market_value,
    10000 * strategy_cumulative AS strategy_value
FROM returns
WINDOW track AS (PARTITION BY model_name, symbol ORDER BY ts)
