-- uses: clean_bars, newest_updates
SELECT u.* EXCLUDE (fetched_at), if(b.symbol IS NULL, 'inserted', 'updated') AS action
FROM newest_updates u LEFT JOIN clean_bars b ON b.symbol = u.symbol AND b.ts = u.ts
UNION ALL
SELECT *, NULL, 'kept' FROM clean_bars ANTI JOIN newest_updates USING (symbol, ts)
