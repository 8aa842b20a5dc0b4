-- Each station's newest floor(n * 0.2) rows, the product in doubles.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY Datetime DESC) AS rn,
         count(*) OVER (PARTITION BY station_code) AS n
  FROM $latest_input
)
SELECT * EXCLUDE (rn, n) FROM r WHERE rn <= floor(CAST(n AS DOUBLE) * CAST(0.2 AS DOUBLE))
