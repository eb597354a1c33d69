-- uses: calendar_features, direction_labels
SELECT
    field,
    field_value,
    count(*) AS n,
    avg(target) AS up_share,
    avg(future_return) AS mean_future_return
FROM direction_labels
JOIN (
    UNPIVOT calendar_features ON day_of_week, month, quarter INTO NAME field VALUE field_value
) USING (symbol, ts)
WHERE future_return IS NOT NULL
GROUP BY field, field_value
