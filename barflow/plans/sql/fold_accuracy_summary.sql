-- uses: scored_forecasts
WITH tracks AS (
    SELECT model_name, symbol, count(*) AS n, n // 6 AS fold_rows, list(hit ORDER BY ts) AS hits
    FROM scored_forecasts
    GROUP BY model_name, symbol
    HAVING n >= 6
),
folds AS (
    SELECT
        model_name,
        symbol,
        fold_rows,
        [list_avg(hits[n - (5 - i) * fold_rows + 1 : n - (4 - i) * fold_rows]) FOR i IN range(5)]
            AS accuracies
    FROM tracks
)
SELECT *, list_avg(accuracies) AS cv_mean, list_stddev_pop(accuracies) AS cv_std FROM folds
