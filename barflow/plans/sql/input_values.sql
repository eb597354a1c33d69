-- uses: model_dataset, calendar_split
-- One row per model row and input, with the row's side of the market-wide split.
UNPIVOT (SELECT d.*, split FROM model_dataset d JOIN calendar_split USING (symbol, ts))
ON COLUMNS(* EXCLUDE (symbol, ts, target, split))
INTO NAME feature VALUE value
