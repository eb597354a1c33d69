-- uses: forecast_outcomes
-- The forecasts that can be judged.
SELECT *, (prediction = target)::INTEGER AS hit FROM forecast_outcomes WHERE status = 'ok'
