-- uses: clean_bars
SELECT * FROM clean_bars WHERE ts > (SELECT max(ts) - INTERVAL 3 YEAR FROM price_bars)
