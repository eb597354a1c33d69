-- uses: clean_bars
SELECT
    symbol,
    ts,
    (isodow(ts) - 1)::INTEGER AS day_of_week,
    month(ts)::INTEGER AS month,
    quarter(ts)::INTEGER AS quarter
FROM clean_bars
