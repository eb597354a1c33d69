-- uses: scored_forecasts
WITH counts AS (
    SELECT
        model_name,
        symbol,
        class,
        count(*) FILTER (target = class) AS support,
        count(*) FILTER (prediction = class) AS claimed,
        count(*) FILTER (target = class AND prediction = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM scored_forecasts)
    GROUP BY model_name, symbol, class
),
classes AS (
    SELECT
        model_name,
        symbol,
        if(class = 1, 'up', 'down') AS label,
        coalesce(hits / nullif(claimed, 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        support
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model_name, symbol, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY model_name, symbol
UNION ALL
SELECT model_name, symbol, 'weighted', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY model_name, symbol
UNION ALL
SELECT model_name, symbol, 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM scored_forecasts
GROUP BY model_name, symbol
