-- uses: scored_forecasts
SELECT
    model_name,
    least(floor(p_up * 10), 9)::INTEGER AS band,
    count(*) AS n,
    avg(p_up) AS mean_p_up,
    avg(target) AS up_share,
    avg((p_up - target) ^ 2) AS brier
FROM scored_forecasts
GROUP BY model_name, band
