-- uses: model_dataset, chrono_split
WITH vectors AS (
    SELECT symbol, ts, list_value(*COLUMNS(* EXCLUDE (symbol, ts, target))) AS features, target
    FROM model_dataset
)
SELECT symbol, ts, split, features, target FROM vectors JOIN chrono_split USING (symbol, ts)
