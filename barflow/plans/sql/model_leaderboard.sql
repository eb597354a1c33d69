-- uses: evaluate_forecasts, backtest_summary
WITH models AS (
    SELECT
        model_name,
        count(*) AS n_symbols,
        avg(accuracy) AS mean_accuracy,
        avg(roc_auc) AS mean_auc,
        median(outperformance) AS median_outperformance
    FROM evaluate_forecasts JOIN backtest_summary USING (model_name, symbol)
    GROUP BY model_name
)
SELECT
    row_number() OVER (ORDER BY round(mean_auc, 9) DESC NULLS LAST, model_name)::INTEGER AS rank,
    *
FROM models
