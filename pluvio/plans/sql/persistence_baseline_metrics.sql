-- 'Raining now' as the forecast of next-hour rain on test rows, per station and pooled.
WITH c AS (
  SELECT station_code, count(*) AS n,
    count(*) FILTER (WHERE target = 1 AND Rain = 1) AS tp,
    count(*) FILTER (WHERE target = 0 AND Rain = 1) AS fp,
    count(*) FILTER (WHERE target = 0 AND Rain = 0) AS tn,
    count(*) FILTER (WHERE target = 1 AND Rain = 0) AS fn
  FROM $metrics_input WHERE split = 'test' GROUP BY station_code
), a AS (
  SELECT * FROM c
  UNION ALL
  SELECT 'ALL', sum(n), sum(tp), sum(fp), sum(tn), sum(fn) FROM c
), d AS (
  SELECT station_code, n, tp, fp, tn, fn,
    CAST(tp AS DOUBLE) AS dtp, CAST(fp AS DOUBLE) AS dfp, CAST(tn AS DOUBLE) AS dtn, CAST(fn AS DOUBLE) AS dfn, CAST(n AS DOUBLE) AS dn
  FROM a
), m AS (
  SELECT *,
    CASE WHEN dtp + dfp = 0 THEN 0.0 ELSE dtp / (dtp + dfp) END AS p1,
    CASE WHEN dtn + dfn = 0 THEN 0.0 ELSE dtn / (dtn + dfn) END AS p0,
    CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE dtp / (dtp + dfn) END AS r1,
    CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE dtn / (dtn + dfp) END AS r0,
    CASE WHEN 2 * dtp + dfp + dfn = 0 THEN 0.0 ELSE 2 * dtp / (2 * dtp + dfp + dfn) END AS f1_1,
    CASE WHEN 2 * dtn + dfn + dfp = 0 THEN 0.0 ELSE 2 * dtn / (2 * dtn + dfn + dfp) END AS f1_0,
    CASE WHEN dtp + dfn > 0 THEN 1.0 ELSE 0.0 END AS l1,
    CASE WHEN dtn + dfp > 0 THEN 1.0 ELSE 0.0 END AS l0,
    CASE WHEN dtp + dfn + dfp > 0 THEN 1.0 ELSE 0.0 END AS s1,
    CASE WHEN dtn + dfp + dfn > 0 THEN 1.0 ELSE 0.0 END AS s0,
    sqrt((dtp + dfp) * (dtp + dfn) * (dtn + dfp) * (dtn + dfn)) AS root
  FROM d
)
SELECT station_code, n, tp, fp, tn, fn,
  CASE WHEN dn = 0 THEN 0.0 ELSE (dtp + dtn) / dn END AS accuracy,
  CASE WHEN l1 + l0 = 0 THEN 0.0 ELSE (l1 * r1 + l0 * r0) / (l1 + l0) END AS balanced_accuracy,
  CASE WHEN s1 + s0 = 0 THEN 0.0 ELSE (s1 * p1 + s0 * p0) / (s1 + s0) END AS precision,
  CASE WHEN s1 + s0 = 0 THEN 0.0 ELSE (s1 * r1 + s0 * r0) / (s1 + s0) END AS recall,
  CASE WHEN s1 + s0 = 0 THEN 0.0 ELSE (s1 * f1_1 + s0 * f1_0) / (s1 + s0) END AS f1,
  CASE WHEN root = 0 THEN 0.0 ELSE (dtp * dtn - dfp * dfn) / root END AS mcc,
  CASE WHEN dn = 0 THEN 0.0 ELSE ((dtp + dfn) * p1 + (dtn + dfp) * p0) / dn END AS weighted_precision,
  CASE WHEN dn = 0 THEN 0.0 ELSE ((dtp + dfn) * r1 + (dtn + dfp) * r0) / dn END AS weighted_recall,
  CASE WHEN dn = 0 THEN 0.0 ELSE ((dtp + dfn) * f1_1 + (dtn + dfp) * f1_0) / dn END AS weighted_f1
FROM m
