-- uses: volume_features
WITH peaks AS (
    SELECT ts::DATE AS day, symbol, max(volume_ratio_20d) AS volume_ratio_20d
    FROM volume_features
    WHERE volume_ratio_20d IS NOT NULL
    GROUP BY ALL
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY round(volume_ratio_20d, 9) DESC, symbol)::INTEGER
        AS rank,
    symbol,
    volume_ratio_20d
FROM peaks
QUALIFY rank <= 10
