-- uses: evaluate_forecasts
SELECT
    model_name,
    unnest([0, 0, 1, 1]) AS target,
    unnest([0, 1, 0, 1]) AS prediction,
    unnest([sum(tn), sum(fp), sum(fn), sum(tp)])::BIGINT AS n
FROM evaluate_forecasts
GROUP BY model_name
