WITH signals AS (
    SELECT DISTINCT
        model_name,
        symbol,
        ts,
        p_up,
        CASE WHEN p_up > 6e-1 THEN 1 WHEN p_up < 4e-1 THEN -1 ELSE 0 END AS signal
    FROM forecasts
    WHERE p_up BETWEEN 0 AND 1 AND NOT isnan(p_up)
)
SELECT
    *,
    lag(signal) OVER (PARTITION BY model_name, symbol ORDER BY ts) AS previous_signal,
    signal IS DISTINCT FROM previous_signal AS is_trade
FROM signals
