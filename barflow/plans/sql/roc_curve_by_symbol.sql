-- uses: scored_forecasts
WITH counts AS (
    SELECT DISTINCT
        model_name, symbol,
        p_up AS threshold,
        count(*) FILTER (target = 0) OVER at_least AS fp,
        count(*) FILTER (target = 1) OVER at_least AS tp
    FROM scored_forecasts
    WINDOW at_least AS (PARTITION BY model_name, symbol ORDER BY p_up DESC)
),
points AS (
    SELECT *
    FROM counts
    WINDOW curve AS (PARTITION BY model_name, symbol ORDER BY threshold DESC)
    QUALIFY coalesce(
        lag(fp) OVER curve + lead(fp) OVER curve <> 2 * fp
            OR lag(tp) OVER curve + lead(tp) OVER curve <> 2 * tp,
        true
    )
    UNION ALL
    SELECT DISTINCT model_name, symbol, NULL, 0, 0 FROM counts
)
SELECT
    model_name, symbol,
    row_number() OVER (whole ORDER BY threshold DESC NULLS FIRST) - 1 AS point,
    threshold,
    fp,
    tp,
    fp / nullif(max(fp) OVER whole, 0) AS fpr,
    tp / nullif(max(tp) OVER whole, 0) AS tpr
FROM points
WINDOW whole AS (PARTITION BY model_name, symbol)
