-- uses: model_dataset, input_values
WITH places AS (
    SELECT column_name AS feature, row_number() OVER () AS place
    FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM model_dataset) ON COLUMNS(*)
        INTO NAME column_name VALUE n
    )
),
ranked AS (
    SELECT
        symbol,
        ts,
        feature,
        place,
        round(value, 8) AS rounded,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM input_values JOIN places USING (feature)
    WHERE split = 'train'
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 8))
),
pairs AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        count(*) AS n,
        min(a.rounded) < max(a.rounded) AND min(b.rounded) < max(b.rounded) AS both_vary,
        corr(a.rounded, b.rounded) AS linear,
        corr(a.mean_rank, b.mean_rank) AS by_rank
    FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.ts = b.ts AND a.place < b.place
    GROUP BY ALL
)
SELECT
    feature_a,
    feature_b,
    n,
    if(both_vary, linear, NULL) AS pearson,
    if(both_vary, by_rank, NULL) AS spearman
FROM pairs
