-- Rows per station, split and rain flag, with the share of the station and split.
WITH s AS (
  SELECT station_code, split, Rain, count(*) AS rows FROM $counts_input GROUP BY ALL
), a AS (
  SELECT * FROM s UNION ALL SELECT station_code, 'all', Rain, sum(rows) FROM s GROUP BY station_code, Rain
)
SELECT station_code, split, Rain, CAST(rows AS BIGINT) AS rows, rows / sum(rows) OVER (PARTITION BY station_code, split) AS share FROM a
