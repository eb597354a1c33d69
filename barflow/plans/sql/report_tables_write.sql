-- uses: evaluate_forecasts, roc_curve_by_symbol, backtest_ledger
SELECT 'confusion' AS report, model_name, 4 * count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols
FROM evaluate_forecasts
GROUP BY model_name
UNION ALL
SELECT 'roc', model_name, count(*), count(DISTINCT symbol)
FROM roc_curve_by_symbol
GROUP BY model_name
UNION ALL
SELECT 'equity', model_name, count(*), count(DISTINCT symbol)
FROM backtest_ledger
GROUP BY model_name
