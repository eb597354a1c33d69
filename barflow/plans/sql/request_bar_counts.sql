-- uses: clean_bars, typed_requests
WITH valid AS (
    SELECT request_id, symbol, try_cast(period[1] AS INTEGER) AS years, test_size
    FROM typed_requests
    WHERE symbol <> '' AND regexp_full_match(period, '[1-9]y') AND test_size > 0 AND test_size < 1
),
counted AS (
    SELECT
        v.*,
        count(b.ts) FILTER (b.ts > (SELECT max(ts) FROM price_bars) - to_years(years)) AS n_bars
    FROM valid v LEFT JOIN clean_bars b ON b.symbol = v.symbol
    GROUP BY v.request_id, v.symbol, v.years, v.test_size
)
SELECT
    r.request_id,
    CASE WHEN n_bars IS NULL THEN 'invalid' WHEN n_bars = 0 THEN 'no_data' ELSE 'ok' END AS status,
    c.symbol,
    c.years,
    c.test_size,
    n_bars
FROM run_requests r LEFT JOIN counted c ON c.request_id = r.request_id
