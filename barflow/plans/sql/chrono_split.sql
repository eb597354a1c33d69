-- uses: model_dataset
WITH sided AS (
    SELECT
        symbol,
        ts,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) AS position,
        if(position <= floor(count(*) OVER (PARTITION BY symbol) * (1 - 2e-1)), 'train', 'test')
            AS split
    FROM model_dataset
)
SELECT *, count(*) OVER (PARTITION BY symbol, split) AS side_rows FROM sided
