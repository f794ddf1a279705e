-- Scorecard of every saved run: eight dimension means (exact, half-up to tenths), weighted overall, grade, tallies.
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
  FROM runs r JOIN overall o USING (run_id)),
pivoted AS (
  SELECT run_id,
    CAST(max(tenths) FILTER (WHERE dimension = 'completeness') AS DOUBLE) / 10 AS completeness,
    CAST(max(tenths) FILTER (WHERE dimension = 'uniqueness') AS DOUBLE) / 10 AS uniqueness,
    CAST(max(tenths) FILTER (WHERE dimension = 'validity') AS DOUBLE) / 10 AS validity,
    CAST(max(tenths) FILTER (WHERE dimension = 'accuracy') AS DOUBLE) / 10 AS accuracy,
    CAST(max(tenths) FILTER (WHERE dimension = 'timeliness') AS DOUBLE) / 10 AS timeliness,
    CAST(max(tenths) FILTER (WHERE dimension = 'consistency') AS DOUBLE) / 10 AS consistency,
    CAST(max(tenths) FILTER (WHERE dimension = 'schema') AS DOUBLE) / 10 AS schema,
    CAST(max(tenths) FILTER (WHERE dimension = 'empty_strings') AS DOUBLE) / 10 AS empty_strings,
    NULL AS _end
  FROM scored GROUP BY run_id)
SELECT r.run_id, r.table_name, r.row_count, p.completeness, p.uniqueness, p.validity, p.accuracy, p.timeliness,
  p.consistency, p.schema, p.empty_strings, r.overall_score,
  CASE WHEN overall_score >= 90 THEN 'Excellent' WHEN overall_score >= 75 THEN 'Good'
    WHEN overall_score >= 60 THEN 'Fair' WHEN overall_score >= 40 THEN 'Poor' ELSE 'Critical' END AS grade,
  r.total_checks, r.passed_checks, r.failed_checks
FROM run_scores r JOIN pivoted p USING (run_id)
