-- uses: model_dataset, input_values
WITH names AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (symbol, ts, target))) FROM model_dataset)
    ON COLUMNS(*) INTO NAME feature VALUE n
)
SELECT
    feature,
    avg(value) FILTER (split = 'train') AS train_mean,
    stddev_samp(value) FILTER (split = 'train') AS train_std,
    avg(value) FILTER (split = 'test') AS test_mean,
    stddev_samp(value) FILTER (split = 'test') AS test_std,
    if(train_std >= 1e-9, (test_mean - train_mean) / train_std, NULL) AS shift
FROM names LEFT JOIN input_values USING (feature)
GROUP BY feature
