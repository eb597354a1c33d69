-- uses: scored_forecasts
SELECT model_name, ts::DATE AS day, count(*) AS n, sum(hit)::BIGINT AS n_right, avg(hit) AS accuracy
FROM scored_forecasts
GROUP BY model_name, day
