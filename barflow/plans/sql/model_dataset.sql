-- uses: model_columns
SELECT * FROM model_columns WHERE COLUMNS(*) IS NOT NULL
