-- uses: latest_indicator_snapshot
SELECT * FROM latest_indicator_snapshot
