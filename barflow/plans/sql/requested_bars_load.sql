-- uses: clean_bars, typed_requests
SELECT * FROM clean_bars WHERE symbol IN (SELECT symbol FROM typed_requests)
