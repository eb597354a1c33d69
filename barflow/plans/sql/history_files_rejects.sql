-- uses: history_lines
SELECT file_id, line_no, symbol, reason, line FROM history_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, symbol, 'no_data', NULL
FROM history_files
WHERE file_id NOT IN (SELECT file_id FROM history_lines)
