-- uses: model_dataset
SELECT
    symbol,
    ts,
    dense_rank() OVER (ORDER BY ts) AS time_index,
    if(time_index <= floor(count(DISTINCT ts) OVER () * 8e-1), 'train', 'test') AS split
FROM model_dataset
