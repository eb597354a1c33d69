-- uses: model_columns
SELECT
    symbol,
    ts,
    row_number() OVER (PARTITION BY symbol ORDER BY ts) AS position,
    if(position < 50, 'warm_up', 'mid_series') AS cause,
    regexp_extract_all(bar::VARCHAR, '''(\w+)'': NULL', 1) AS missing
FROM model_columns bar
QUALIFY len(missing) > 0
