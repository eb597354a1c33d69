-- uses: history_lines
WITH winners AS (
    SELECT
        *,
        [if(isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
            FOR field IN fields] AS numbers
    FROM history_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ts ORDER BY fetched_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT
    symbol,
    ts,
    numbers[2] AS open,
    numbers[3] AS high,
    numbers[4] AS low,
    numbers[5] AS close,
    try_cast(fields[6] AS BIGINT) AS volume,
    numbers[7] AS dividends,
    numbers[8] AS stock_splits,
    file_id
FROM winners
