-- Rows and first and last hour per station and split, plus split 'all'.
WITH s AS (
  SELECT station_code, split, count(*) AS rows, min(Datetime) AS first_hour, max(Datetime) AS last_hour FROM $extent_input GROUP BY ALL
)
SELECT * FROM s
UNION ALL
SELECT station_code, 'all', sum(rows), min(first_hour), max(last_hour) FROM s GROUP BY station_code
