-- Per saved run and dimension (all eight): number of checks and the exact mean score, half-up to tenths.
WITH dims AS (
  SELECT * FROM (VALUES ('completeness', 30), ('uniqueness', 20), ('validity', 15), ('accuracy', 10),
    ('timeliness', 10), ('consistency', 10), ('schema', 3), ('empty_strings', 2)) AS t(dimension, weight)),
per AS (
  SELECT run_id, check_type, count(*) AS n, sum(CAST(round(score * 100) AS BIGINT)) AS h
  FROM check_history GROUP BY run_id, check_type),
runs AS (
  SELECT run_id, max(table_name) AS table_name, max(source_name) AS source_name, max(profiled_at) AS profiled_at,
    max(row_count) AS row_count, count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed_checks,
    count(*) FILTER (WHERE NOT passed) AS failed_checks
  FROM check_history GROUP BY run_id),
scored AS (
  SELECT r.run_id, d.dimension, d.weight, coalesce(p.n, 0) AS checks,
    CASE WHEN p.n IS NULL THEN 1000 ELSE (2 * p.h + 10 * p.n) // (20 * p.n) END AS tenths
  FROM runs r CROSS JOIN dims d LEFT JOIN per p ON p.run_id = r.run_id AND p.check_type = d.dimension),
overall AS (
  SELECT run_id, (2 * sum(weight * tenths) + 100) // 200 AS overall_tenths FROM scored GROUP BY run_id),
run_scores AS (
  SELECT r.*, o.overall_tenths, CAST(o.overall_tenths AS DOUBLE) / 10 AS overall_score
  FROM runs r JOIN overall o USING (run_id))
SELECT run_id, dimension, CAST(checks AS BIGINT) AS checks, CAST(tenths AS DOUBLE) / 10 AS score,
  CAST(weight AS INTEGER) AS weight
FROM scored
