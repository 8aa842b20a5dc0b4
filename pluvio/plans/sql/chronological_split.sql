-- The newest ceil(n * 0.2) rows of each station are test, the product in doubles.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY Datetime) AS rn,
         count(*) OVER (PARTITION BY station_code) AS n
  FROM $split_input
)
SELECT * EXCLUDE (rn, n), CASE WHEN rn > n - ceil(CAST(n AS DOUBLE) * CAST(0.2 AS DOUBLE)) THEN 'test' ELSE 'train' END AS split
FROM r
