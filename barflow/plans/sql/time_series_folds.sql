-- uses: chrono_split
WITH members AS (
    SELECT *, side_rows // 6 AS size, unnest([0, 1, 2, 3, 4]) AS fold
    FROM chrono_split
    WHERE split = 'train' AND side_rows >= 6
)
SELECT symbol, fold, ts, if(position <= side_rows - (5 - fold) * size, 'train', 'test') AS role
FROM members
WHERE position <= side_rows - (4 - fold) * size
