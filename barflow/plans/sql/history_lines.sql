-- Every data line of the downloaded files, with its fields and the reason to refuse it, if any.
WITH numbered AS (
    SELECT
        file_id,
        symbol,
        fetched_at,
        generate_subscripts(string_split(content, chr(10)), 1)::BIGINT AS line_no,
        unnest(string_split(content, chr(10))) AS raw
    FROM history_files
),
split AS (
    SELECT
        * EXCLUDE (raw),
        regexp_replace(raw, '\r$', '') AS line,
        string_split(line, ',') AS fields,
        try_cast(regexp_replace(fields[1], '[+-]\d\d:\d\d$', '') AS TIMESTAMP) AS ts
    FROM numbered
)
SELECT
    *,
    CASE
        WHEN len(fields) <> 8 THEN 'field_count'
        WHEN ts IS NULL OR year(ts) < 1 OR NOT regexp_full_match(
            fields[1], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?)?'
        ) THEN 'bad_date'
        WHEN NOT regexp_full_match(fields[6], '|NaN|\d{1,18}') OR NOT list_bool_and(
            [regexp_full_match(fields[i], '|NaN|-?\d+(\.\d+)?') FOR i IN [2, 3, 4, 5, 7, 8]]
        ) THEN 'bad_number'
    END AS reason
FROM split
WHERE line <> '' AND NOT starts_with(line, 'Date,')
