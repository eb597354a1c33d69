-- uses: direction_labels, chrono_split
SELECT symbol, split, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(target) AS up_share
FROM chrono_split JOIN direction_labels USING (symbol, ts)
GROUP BY symbol, split
