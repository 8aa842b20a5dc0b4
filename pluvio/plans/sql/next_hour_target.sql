-- The next row's rain flag within each station and split; the last row of each dropped.
WITH t AS (
  SELECT *, lead(Rain) OVER (PARTITION BY station_code, split ORDER BY Datetime) AS target FROM $target_input
)
SELECT * FROM t WHERE target IS NOT NULL
