-- ROC-AUC (ties count one half) and average precision of current humidity, per station and pooled.
WITH t AS (
  SELECT station_code, Humidity AS s, target FROM $curve_input WHERE split = 'test'
), c AS (
  SELECT station_code, s, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target <> 1) AS neg FROM t GROUP BY ALL
), a AS (
  SELECT * FROM c UNION ALL SELECT 'ALL', s, sum(pos), sum(neg) FROM c GROUP BY s
), k AS (
  SELECT *, sum(pos) OVER w AS cpos, sum(neg) OVER w AS cneg, sum(neg) OVER (PARTITION BY station_code) AS nn
  FROM a WINDOW w AS (PARTITION BY station_code ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT station_code, sum(pos) AS positives, sum(neg) AS negatives,
    sum(pos * ((nn - cneg) + 0.5 * neg)) AS roc, sum(pos * cpos / (cpos + cneg)) AS ap
  FROM k GROUP BY station_code
)
SELECT station_code, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN roc / (CAST(positives AS DOUBLE) * negatives) END AS roc_auc,
  CASE WHEN positives > 0 AND negatives > 0 THEN ap / positives END AS pr_auc
FROM g
