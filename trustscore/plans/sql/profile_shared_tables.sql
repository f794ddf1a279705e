-- Column profile of the fourteen shared tables, one row per column; arrays compare element-wise.
SELECT 'region' AS table_name, 'r_regionkey' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE r_regionkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE r_regionkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT r_regionkey) AS distinct_count,
  CAST(min(r_regionkey) AS DOUBLE) AS min_value, CAST(max(r_regionkey) AS DOUBLE) AS max_value, round(avg(r_regionkey), 4) AS mean_value
FROM region
UNION ALL
SELECT 'region' AS table_name, 'r_name' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE r_name IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE r_name IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT r_name) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM region
UNION ALL
SELECT 'nation' AS table_name, 'n_nationkey' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE n_nationkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE n_nationkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT n_nationkey) AS distinct_count,
  CAST(min(n_nationkey) AS DOUBLE) AS min_value, CAST(max(n_nationkey) AS DOUBLE) AS max_value, round(avg(n_nationkey), 4) AS mean_value
FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_name' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE n_name IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE n_name IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT n_name) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_regionkey' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE n_regionkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE n_regionkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT n_regionkey) AS distinct_count,
  CAST(min(n_regionkey) AS DOUBLE) AS min_value, CAST(max(n_regionkey) AS DOUBLE) AS max_value, round(avg(n_regionkey), 4) AS mean_value
FROM nation
UNION ALL
SELECT 'customer' AS table_name, 'c_custkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE c_custkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE c_custkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT c_custkey) AS distinct_count,
  CAST(min(c_custkey) AS DOUBLE) AS min_value, CAST(max(c_custkey) AS DOUBLE) AS max_value, round(avg(c_custkey), 4) AS mean_value
FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_name' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE c_name IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE c_name IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT c_name) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_nationkey' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE c_nationkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE c_nationkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT c_nationkey) AS distinct_count,
  CAST(min(c_nationkey) AS DOUBLE) AS min_value, CAST(max(c_nationkey) AS DOUBLE) AS max_value, round(avg(c_nationkey), 4) AS mean_value
FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_acctbal' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE c_acctbal IS NULL OR (lower(CAST(c_acctbal AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE c_acctbal IS NULL OR (lower(CAST(c_acctbal AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT c_acctbal) FILTER (WHERE NOT (lower(CAST(c_acctbal AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(c_acctbal) FILTER (WHERE NOT (lower(CAST(c_acctbal AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(c_acctbal) FILTER (WHERE NOT (lower(CAST(c_acctbal AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(c_acctbal) FILTER (WHERE NOT (lower(CAST(c_acctbal AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_mktsegment' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE c_mktsegment IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE c_mktsegment IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT c_mktsegment) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM customer
UNION ALL
SELECT 'supplier' AS table_name, 's_suppkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE s_suppkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE s_suppkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT s_suppkey) AS distinct_count,
  CAST(min(s_suppkey) AS DOUBLE) AS min_value, CAST(max(s_suppkey) AS DOUBLE) AS max_value, round(avg(s_suppkey), 4) AS mean_value
FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_name' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE s_name IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE s_name IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT s_name) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_nationkey' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE s_nationkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE s_nationkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT s_nationkey) AS distinct_count,
  CAST(min(s_nationkey) AS DOUBLE) AS min_value, CAST(max(s_nationkey) AS DOUBLE) AS max_value, round(avg(s_nationkey), 4) AS mean_value
FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_acctbal' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE s_acctbal IS NULL OR (lower(CAST(s_acctbal AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE s_acctbal IS NULL OR (lower(CAST(s_acctbal AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT s_acctbal) FILTER (WHERE NOT (lower(CAST(s_acctbal AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(s_acctbal) FILTER (WHERE NOT (lower(CAST(s_acctbal AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(s_acctbal) FILTER (WHERE NOT (lower(CAST(s_acctbal AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(s_acctbal) FILTER (WHERE NOT (lower(CAST(s_acctbal AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM supplier
UNION ALL
SELECT 'part' AS table_name, 'p_partkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE p_partkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE p_partkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT p_partkey) AS distinct_count,
  CAST(min(p_partkey) AS DOUBLE) AS min_value, CAST(max(p_partkey) AS DOUBLE) AS max_value, round(avg(p_partkey), 4) AS mean_value
FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_name' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE p_name IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE p_name IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT p_name) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_brand' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE p_brand IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE p_brand IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT p_brand) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_type' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE p_type IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE p_type IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT p_type) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_size' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE p_size IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE p_size IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT p_size) AS distinct_count,
  CAST(min(p_size) AS DOUBLE) AS min_value, CAST(max(p_size) AS DOUBLE) AS max_value, round(avg(p_size), 4) AS mean_value
FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_retailprice' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE p_retailprice IS NULL OR (lower(CAST(p_retailprice AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE p_retailprice IS NULL OR (lower(CAST(p_retailprice AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT p_retailprice) FILTER (WHERE NOT (lower(CAST(p_retailprice AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(p_retailprice) FILTER (WHERE NOT (lower(CAST(p_retailprice AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(p_retailprice) FILTER (WHERE NOT (lower(CAST(p_retailprice AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(p_retailprice) FILTER (WHERE NOT (lower(CAST(p_retailprice AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM part
UNION ALL
SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE o_orderkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE o_orderkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT o_orderkey) AS distinct_count,
  CAST(min(o_orderkey) AS DOUBLE) AS min_value, CAST(max(o_orderkey) AS DOUBLE) AS max_value, round(avg(o_orderkey), 4) AS mean_value
FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_custkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE o_custkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE o_custkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT o_custkey) AS distinct_count,
  CAST(min(o_custkey) AS DOUBLE) AS min_value, CAST(max(o_custkey) AS DOUBLE) AS max_value, round(avg(o_custkey), 4) AS mean_value
FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderstatus' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE o_orderstatus IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE o_orderstatus IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT o_orderstatus) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_totalprice' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE o_totalprice IS NULL OR (lower(CAST(o_totalprice AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE o_totalprice IS NULL OR (lower(CAST(o_totalprice AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT o_totalprice) FILTER (WHERE NOT (lower(CAST(o_totalprice AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(o_totalprice) FILTER (WHERE NOT (lower(CAST(o_totalprice AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(o_totalprice) FILTER (WHERE NOT (lower(CAST(o_totalprice AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(o_totalprice) FILTER (WHERE NOT (lower(CAST(o_totalprice AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderdate' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE o_orderdate IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE o_orderdate IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT o_orderdate) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderpriority' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE o_orderpriority IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE o_orderpriority IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT o_orderpriority) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM orders
UNION ALL
SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_orderkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_orderkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_orderkey) AS distinct_count,
  CAST(min(l_orderkey) AS DOUBLE) AS min_value, CAST(max(l_orderkey) AS DOUBLE) AS max_value, round(avg(l_orderkey), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_partkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_partkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_partkey) AS distinct_count,
  CAST(min(l_partkey) AS DOUBLE) AS min_value, CAST(max(l_partkey) AS DOUBLE) AS max_value, round(avg(l_partkey), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_suppkey' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_suppkey IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_suppkey IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_suppkey) AS distinct_count,
  CAST(min(l_suppkey) AS DOUBLE) AS min_value, CAST(max(l_suppkey) AS DOUBLE) AS max_value, round(avg(l_suppkey), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linenumber' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_linenumber IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_linenumber IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_linenumber) AS distinct_count,
  CAST(min(l_linenumber) AS DOUBLE) AS min_value, CAST(max(l_linenumber) AS DOUBLE) AS max_value, round(avg(l_linenumber), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_quantity' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_quantity IS NULL OR (lower(CAST(l_quantity AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_quantity IS NULL OR (lower(CAST(l_quantity AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_quantity) FILTER (WHERE NOT (lower(CAST(l_quantity AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(l_quantity) FILTER (WHERE NOT (lower(CAST(l_quantity AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(l_quantity) FILTER (WHERE NOT (lower(CAST(l_quantity AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(l_quantity) FILTER (WHERE NOT (lower(CAST(l_quantity AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_extendedprice' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_extendedprice IS NULL OR (lower(CAST(l_extendedprice AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_extendedprice IS NULL OR (lower(CAST(l_extendedprice AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_extendedprice) FILTER (WHERE NOT (lower(CAST(l_extendedprice AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(l_extendedprice) FILTER (WHERE NOT (lower(CAST(l_extendedprice AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(l_extendedprice) FILTER (WHERE NOT (lower(CAST(l_extendedprice AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(l_extendedprice) FILTER (WHERE NOT (lower(CAST(l_extendedprice AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_discount' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_discount IS NULL OR (lower(CAST(l_discount AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_discount IS NULL OR (lower(CAST(l_discount AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_discount) FILTER (WHERE NOT (lower(CAST(l_discount AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(l_discount) FILTER (WHERE NOT (lower(CAST(l_discount AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(l_discount) FILTER (WHERE NOT (lower(CAST(l_discount AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(l_discount) FILTER (WHERE NOT (lower(CAST(l_discount AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_tax' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_tax IS NULL OR (lower(CAST(l_tax AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_tax IS NULL OR (lower(CAST(l_tax AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_tax) FILTER (WHERE NOT (lower(CAST(l_tax AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(l_tax) FILTER (WHERE NOT (lower(CAST(l_tax AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(l_tax) FILTER (WHERE NOT (lower(CAST(l_tax AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(l_tax) FILTER (WHERE NOT (lower(CAST(l_tax AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_returnflag' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_returnflag IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_returnflag IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_returnflag) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linestatus' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_linestatus IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_linestatus IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_linestatus) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_shipdate' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE l_shipdate IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE l_shipdate IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT l_shipdate) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM lineitem
UNION ALL
SELECT 'events' AS table_name, 'event_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE event_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE event_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT event_id) AS distinct_count,
  CAST(min(event_id) AS DOUBLE) AS min_value, CAST(max(event_id) AS DOUBLE) AS max_value, round(avg(event_id), 4) AS mean_value
FROM events
UNION ALL
SELECT 'events' AS table_name, 'ts' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE ts IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE ts IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT ts) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM events
UNION ALL
SELECT 'events' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE user_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT user_id) AS distinct_count,
  CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value, round(avg(user_id), 4) AS mean_value
FROM events
UNION ALL
SELECT 'events' AS table_name, 'event_type' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE event_type IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE event_type IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT event_type) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM events
UNION ALL
SELECT 'events' AS table_name, 'value' AS column_name, 'double' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE value IS NULL OR (lower(CAST(value AS VARCHAR)) = 'nan')) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE value IS NULL OR (lower(CAST(value AS VARCHAR)) = 'nan')) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS distinct_count,
  CAST(min(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')), 4) AS mean_value
FROM events
UNION ALL
SELECT 'events' AS table_name, 'props' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE props IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE props IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT props) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM events
UNION ALL
SELECT 'documents' AS table_name, 'doc_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE doc_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE doc_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT doc_id) AS distinct_count,
  CAST(min(doc_id) AS DOUBLE) AS min_value, CAST(max(doc_id) AS DOUBLE) AS max_value, round(avg(doc_id), 4) AS mean_value
FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'text' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE text IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE text IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT text) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'lang' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE lang IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE lang IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT lang) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'source' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE source IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE source IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT source) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM documents
UNION ALL
SELECT 'documents' AS table_name, 'n_chars' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE n_chars IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE n_chars IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT n_chars) AS distinct_count,
  CAST(min(n_chars) AS DOUBLE) AS min_value, CAST(max(n_chars) AS DOUBLE) AS max_value, round(avg(n_chars), 4) AS mean_value
FROM documents
UNION ALL
SELECT 'embeddings' AS table_name, 'vec_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE vec_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE vec_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT vec_id) AS distinct_count,
  CAST(min(vec_id) AS DOUBLE) AS min_value, CAST(max(vec_id) AS DOUBLE) AS max_value, round(avg(vec_id), 4) AS mean_value
FROM embeddings
UNION ALL
SELECT 'embeddings' AS table_name, 'embedding' AS column_name, 'array<float>' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE embedding IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE embedding IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT embedding) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM embeddings
UNION ALL
SELECT 'embeddings' AS table_name, 'label' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE label IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE label IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT label) AS distinct_count,
  CAST(min(label) AS DOUBLE) AS min_value, CAST(max(label) AS DOUBLE) AS max_value, round(avg(label), 4) AS mean_value
FROM embeddings
UNION ALL
SELECT 'pages' AS table_name, 'page_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE page_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE page_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT page_id) AS distinct_count,
  CAST(min(page_id) AS DOUBLE) AS min_value, CAST(max(page_id) AS DOUBLE) AS max_value, round(avg(page_id), 4) AS mean_value
FROM pages
UNION ALL
SELECT 'pages' AS table_name, 'url' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE url IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE url IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT url) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM pages
UNION ALL
SELECT 'pages' AS table_name, 'html' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE html IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE html IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT html) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM pages
UNION ALL
SELECT 'benchmark' AS table_name, 'item_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE item_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE item_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT item_id) AS distinct_count,
  CAST(min(item_id) AS DOUBLE) AS min_value, CAST(max(item_id) AS DOUBLE) AS max_value, round(avg(item_id), 4) AS mean_value
FROM benchmark
UNION ALL
SELECT 'benchmark' AS table_name, 'text' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE text IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE text IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT text) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM benchmark
UNION ALL
SELECT 'labels' AS table_name, 'doc_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE doc_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE doc_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT doc_id) AS distinct_count,
  CAST(min(doc_id) AS DOUBLE) AS min_value, CAST(max(doc_id) AS DOUBLE) AS max_value, round(avg(doc_id), 4) AS mean_value
FROM labels
UNION ALL
SELECT 'labels' AS table_name, 'quality' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE quality IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE quality IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT quality) AS distinct_count,
  CAST(min(quality) AS DOUBLE) AS min_value, CAST(max(quality) AS DOUBLE) AS max_value, round(avg(quality), 4) AS mean_value
FROM labels
UNION ALL
SELECT 'labels' AS table_name, 'toxic' AS column_name, 'int' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE toxic IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE toxic IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT toxic) AS distinct_count,
  CAST(min(toxic) AS DOUBLE) AS min_value, CAST(max(toxic) AS DOUBLE) AS max_value, round(avg(toxic), 4) AS mean_value
FROM labels
UNION ALL
SELECT 'conversations' AS table_name, 'conv_id' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE conv_id IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE conv_id IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT conv_id) AS distinct_count,
  CAST(min(conv_id) AS DOUBLE) AS min_value, CAST(max(conv_id) AS DOUBLE) AS max_value, round(avg(conv_id), 4) AS mean_value
FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'turn' AS column_name, 'bigint' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE turn IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE turn IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT turn) AS distinct_count,
  CAST(min(turn) AS DOUBLE) AS min_value, CAST(max(turn) AS DOUBLE) AS max_value, round(avg(turn), 4) AS mean_value
FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'role' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE role IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE role IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT role) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM conversations
UNION ALL
SELECT 'conversations' AS table_name, 'text' AS column_name, 'string' AS data_type, count(*) AS total_rows,
  count(*) FILTER (WHERE text IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE text IS NULL) + count(*)) // (2 * count(*))) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT text) AS distinct_count,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value
FROM conversations
