-- uses: clean_bars, direction_labels
WITH logged AS (
    SELECT DISTINCT model_name, symbol, ts, if(p_up BETWEEN 0 AND 1, p_up, NULL) AS p_up
    FROM forecasts
)
SELECT
    logged.*,
    (p_up > 0.5)::INTEGER AS prediction,
    close,
    target,
    CASE WHEN p_up IS NULL THEN 'bad_score' WHEN target IS NULL THEN 'no_bar' ELSE 'ok' END
        AS status
FROM logged
LEFT JOIN clean_bars USING (symbol, ts)
LEFT JOIN direction_labels USING (symbol, ts)
