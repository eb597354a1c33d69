-- uses: newest_updates
SELECT * FROM newest_updates
