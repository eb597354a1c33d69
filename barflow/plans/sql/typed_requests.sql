-- Requests with their defaults, and the ticker trimmed and in ASCII upper case.
SELECT
    request_id,
    translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS symbol,
    coalesce(period, '3y') AS period,
    coalesce(test_size, 0.2) AS test_size
FROM run_requests
