-- uses: history_lines
WITH files AS (
    SELECT
        f.symbol,
        count(line) FILTER (reason IS NULL) AS n_good,
        count(reason) AS n_bad,
        max(ts) FILTER (reason IS NULL) AS last_ts
    FROM history_files f LEFT JOIN history_lines USING (file_id)
    GROUP BY f.symbol, file_id
)
SELECT
    symbol,
    count(*) AS n_files,
    count(*) FILTER (n_good = 0) AS n_useless,
    sum(n_good)::BIGINT AS n_good,
    sum(n_bad)::BIGINT AS n_bad,
    max(last_ts) AS last_ts
FROM files
GROUP BY symbol
