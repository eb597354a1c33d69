-- uses: scored_forecasts
SELECT
    model_name,
    date_trunc('month', ts)::DATE AS month_start,
    count(*) AS n,
    avg(hit) AS accuracy,
    avg(target) AS up_share
FROM scored_forecasts
GROUP BY model_name, month_start
