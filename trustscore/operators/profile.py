"""Column profiles in two aggregates over a table: statistics, and exact distinct counts.

All per-column statistics are aggregate expressions of a single ``agg``: one
scan, partial aggregation on every executor, one row out. The row is then
reshaped into one row per column with ``inline(array(struct(...)))``. Exact
distinct counts come from a second aggregate of their own: Spark evaluates
them by expanding each row once per counted column and pre-aggregating
map-side, so that shuffle carries at most one row per distinct value and map
task, and no other statistic rides along through the expansion.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.functions import (
    blank_sql, col_ref, finite_sql, groupable_sql, missing_sql, nan_to_null_sql, pct_half_up, pct_sql, q, short_key_sql,
    sql_null, sql_str,
)
from trustscore.operators.roles import ColumnRole, column_roles

PROFILE_COLUMNS = [
    "table_name", "column_name", "ordinal", "data_type", "total_rows", "null_count", "null_pct",
    "distinct_count", "uniqueness_pct", "min_value", "max_value", "mean_value", "std_value",
]


def stat_name(role: ColumnRole, stat: str) -> str:
    """Alias of one statistic of one column inside the wide aggregate."""
    return f"c{role.ordinal}__{stat}"


@dataclass(frozen=True)
class ProfileOptions:
    """What the profile pass computes.

    ``blank_as_null`` counts empty and space-only text as missing (CSV sources).
    ``distinct`` is ``"exact"``, ``"approx"`` or ``"none"``.
    """

    blank_as_null: bool = False
    distinct: str = "exact"
    sketch_lg_k: int = 16


def sketch_key_sql(c: str, data_type: T.DataType) -> str:
    """A value as HyperLogLog sketch input: equal keys exactly when the values are equal.

    Strings get a one-character prefix, because the sketch skips empty input;
    integers go in as they are; other types go in as a 64-bit hash of their
    groupable form (nulls stay null and are not counted).
    """
    if isinstance(data_type, T.StringType):
        return f"concat('|', {c})"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({c} AS BIGINT)"
    value = groupable_sql(c, data_type)
    return f"CASE WHEN {value} IS NOT NULL THEN xxhash64({value}) END"


def profile_aggregate_sql(roles: list[ColumnRole], opts: ProfileOptions = ProfileOptions()) -> list[str]:
    """Aggregate expressions (SQL text) of the column profile, one alias per statistic."""
    aggs = ["count(1) AS total_rows"]
    for r in roles:
        c = q(r.name)
        missing = missing_sql(c, r.data_type)
        if r.is_text:
            aggs.append(f"count_if({blank_sql(c)}) AS {stat_name(r, 'blank')}")
            if opts.blank_as_null:
                missing = f"({missing} OR {blank_sql(c)})"
        aggs.append(f"count_if({missing}) AS {stat_name(r, 'null')}")
        value = groupable_sql(c, r.data_type)
        if r.is_text and opts.blank_as_null:
            value = f"(CASE WHEN {blank_sql(c)} THEN NULL ELSE {c} END)"
        if opts.distinct == "approx":
            key = sketch_key_sql(c, r.data_type)
            if r.is_text and opts.blank_as_null:
                key = f"(CASE WHEN {blank_sql(c)} THEN NULL ELSE {key} END)"
            aggs.append(f"hll_sketch_estimate(hll_sketch_agg({key}, {int(opts.sketch_lg_k)})) "
                        f"AS {stat_name(r, 'distinct')}")
        if r.is_numeric:
            v = nan_to_null_sql(c, r.data_type)
            fin = finite_sql(c, r.data_type)
            aggs += [
                f"count({v}) AS {stat_name(r, 'nonnull')}",
                f"CAST(min({v}) AS DOUBLE) AS {stat_name(r, 'min')}",
                f"CAST(max({v}) AS DOUBLE) AS {stat_name(r, 'max')}",
                f"CAST(avg({v}) AS DOUBLE) AS {stat_name(r, 'mean')}",
                f"count({fin}) AS {stat_name(r, 'finite')}",
                f"stddev_samp({fin}) AS {stat_name(r, 'std')}",
            ]
    return aggs


def distinct_value_sql(r: ColumnRole, opts: ProfileOptions = ProfileOptions()) -> str:
    """The value whose distinct non-null count the profile reports (NaN and, optionally, blanks as null)."""
    c = q(r.name)
    if r.is_text and opts.blank_as_null:
        return f"(CASE WHEN {blank_sql(c)} THEN NULL ELSE {short_key_sql(c)} END)"
    return short_key_sql(c) if r.is_text else groupable_sql(c, r.data_type)


def distinct_aggregate_sql(roles: list[ColumnRole], opts: ProfileOptions = ProfileOptions()) -> list[str]:
    """Exact distinct counts only, one alias per column.

    Kept in an aggregate of their own: Spark evaluates several distinct counts
    by expanding each row once per counted column, and every other aggregate
    in the same ``agg`` would ride along through that expansion and its shuffle.
    """
    return [f"count(DISTINCT {distinct_value_sql(r, opts)}) AS {stat_name(r, 'distinct')}" for r in roles]


# Columns per distinct-count aggregate. Spark expands each row once per distinct count and each
# copy carries every counted column, so one aggregate over n columns costs n * n values per row;
# chunks keep that to n * DISTINCT_PER_PASS, and each chunk reads only its own columns.
DISTINCT_PER_PASS = 32


def distinct_chunks(roles: list[ColumnRole]) -> list[list[ColumnRole]]:
    return [roles[i:i + DISTINCT_PER_PASS] for i in range(0, len(roles), DISTINCT_PER_PASS)]


def distinct_rows(df: DataFrame, roles: list[ColumnRole], opts: ProfileOptions = ProfileOptions()) -> DataFrame:
    """One row per column: ``ordinal`` and its exact ``distinct_count``, from distinct-only aggregates."""
    out = None
    for chunk in distinct_chunks(roles):
        agg = df.agg(*[F.expr(e) for e in distinct_aggregate_sql(chunk, opts)])
        structs = ", ".join(f"named_struct('ordinal', {r.ordinal}, 'distinct_count', "
                            f"CAST({stat_name(r, 'distinct')} AS BIGINT))" for r in chunk)
        part = agg.selectExpr(f"inline(array({structs}))")
        out = part if out is None else out.unionByName(part)
    return out


def profile_aggregates(roles: list[ColumnRole], opts: ProfileOptions = ProfileOptions()) -> list[Column]:
    """Aggregate columns of the column profile, one alias per statistic."""
    return [F.expr(e) for e in profile_aggregate_sql(roles, opts)]


# Columns per projection when the wide aggregate is unfolded into one row per column;
# keeps each generated method under the JVM's 64 KB limit at any table width.
COLUMNS_PER_PROJECTION = 64


def _raw_struct_sql(r: ColumnRole, opts: ProfileOptions) -> str:
    """One column's raw statistics as SQL ``named_struct`` text; percentages are derived later, once."""
    distinct = stat_name(r, "distinct") if opts.distinct == "approx" else "NULL"
    if r.is_numeric:
        mn, mx, mean, std = (stat_name(r, s) for s in ("min", "max", "mean", "std"))
        nonnull, finite = stat_name(r, "nonnull"), stat_name(r, "finite")
    else:
        mn = mx = mean = std = finite = "NULL"
        nonnull = f"(total_rows - {stat_name(r, 'null')})"
    fields = [
        ("column_name", sql_str(r.name), "STRING"),
        ("ordinal", str(r.ordinal), "INT"),
        ("data_type", sql_str(r.data_type.simpleString()), "STRING"),
        ("null_count", stat_name(r, "null"), "BIGINT"),
        ("distinct_count", distinct, "BIGINT"),
        ("min_value", mn, "DOUBLE"), ("max_value", mx, "DOUBLE"),
        ("mean_raw", mean, "DOUBLE"), ("std_raw", std, "DOUBLE"),
        ("blank_count", stat_name(r, "blank") if r.is_text else "NULL", "BIGINT"),
        ("non_null_count", nonnull, "BIGINT"),
        ("finite_count", finite, "BIGINT"),
    ]
    return "named_struct(" + ", ".join(f"'{k}', CAST({v} AS {t})" for k, v, t in fields) + ")"


def profile_from_aggregate(agg_row: DataFrame, roles: list[ColumnRole], table_name: str | None,
                           opts: ProfileOptions = ProfileOptions(), distinct: DataFrame | None = None) -> DataFrame:
    """Reshape the one-row wide aggregate into one row per column.

    ``distinct`` (one row per column: ordinal, distinct_count) supplies exact
    distinct counts; it has as many rows as the table has columns, so it is
    broadcast to the reshaped rows.
    """
    structs = [_raw_struct_sql(r, opts) for r in roles]
    raw = None
    for i in range(0, len(structs), COLUMNS_PER_PROJECTION):
        chunk = ", ".join(structs[i:i + COLUMNS_PER_PROJECTION])
        part = agg_row.selectExpr("CAST(total_rows AS BIGINT) AS total_rows", f"inline(array({chunk}))")
        raw = part if raw is None else raw.unionByName(part)
    if distinct is not None:
        raw = raw.drop("distinct_count").join(F.broadcast(distinct), "ordinal", "left")
    uniq = pct_sql("distinct_count", "total_rows") if opts.distinct != "none" else sql_null("DOUBLE")
    return raw.selectExpr(
        f"{sql_str(table_name)} AS table_name", "column_name", "ordinal", "data_type", "total_rows",
        "null_count", f"{pct_sql('null_count', 'total_rows')} AS null_pct", "distinct_count",
        f"{uniq} AS uniqueness_pct", "min_value", "max_value", "round(mean_raw, 4) AS mean_value",
        "round(std_raw, 4) AS std_value", "blank_count", "non_null_count", "finite_count")


def table_profile(df: DataFrame, table_name: str | None = None,
                  opts: ProfileOptions = ProfileOptions()) -> DataFrame:
    """Full column profile: one row per column, from a statistics scan and a distinct-count scan.

    Columns: table_name, column_name, ordinal, data_type, total_rows, null_count,
    null_pct, distinct_count, uniqueness_pct, min_value, max_value, mean_value,
    std_value, blank_count, non_null_count, finite_count.
    """
    roles = column_roles(df.schema)
    agg = df.agg(*profile_aggregates(roles, opts))
    if len(roles) > COLUMNS_PER_PROJECTION:
        agg = agg.persist()
    distinct = distinct_rows(df, roles, opts) if opts.distinct == "exact" and roles else None
    return profile_from_aggregate(agg, roles, table_name, opts, distinct)


# Tables profiled by one job, and jobs at a time. A plan over thousands of tables is too deep for Spark to plan.
TABLES_PER_JOB = 24
CONCURRENT_JOBS = 8


def union_all(parts: list[DataFrame]) -> DataFrame:
    """The union of many DataFrames by name, paired so that the plan stays shallow."""
    while len(parts) > 1:
        parts = [a[0].unionByName(a[1]) if len(a) > 1 else a[0] for a in (parts[i:i + 2] for i in range(0, len(parts), 2))]
    return parts[0]


def profile_tables(tables: dict[str, DataFrame], opts: ProfileOptions = ProfileOptions()) -> DataFrame:
    """Profiles of several tables as one DataFrame.

    Up to ``TABLES_PER_JOB`` tables are profiled when the result is read. More are profiled at once, group by
    group, and their profiles kept in the checkpoint folder.
    """
    names = list(tables)
    groups = [names[i:i + TABLES_PER_JOB] for i in range(0, len(names), TABLES_PER_JOB)]
    profiles = lambda group: union_all([table_profile(tables[n], n, opts) for n in group])
    if len(groups) == 1:
        return profiles(groups[0])
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:  # one row per column of each table
        return union_all(list(pool.map(lambda group: profiles(group).coalesce(1).checkpoint(), groups)))


def null_stats(df: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Rows and missing values per column, with the missing share in percent."""
    prof = table_profile(df, None, ProfileOptions(blank_as_null=blank_as_null, distinct="none"))
    return prof.select("column_name", "total_rows", "null_count", "null_pct")


def blank_aware_null_stats(df: DataFrame) -> DataFrame:
    """Missing-value counts of a text export: null, empty and space-only values are missing."""
    prof = table_profile(df, None, ProfileOptions(blank_as_null=True, distinct="none"))
    return prof.select(
        "column_name", "total_rows",
        F.col("null_count").alias("missing_count"),
        F.coalesce(F.col("blank_count"), F.lit(0)).cast("long").alias("blank_count"),
        F.col("null_pct").alias("missing_pct"),
    )


def distinct_stats(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column and their share of all rows."""
    return table_profile(df).select("column_name", "total_rows", "distinct_count", "uniqueness_pct")


def numeric_stats(df: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of every numeric column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    prof = table_profile(df.select(*[col_ref(n) for n in numeric]), None, ProfileOptions(distinct="none"))
    return prof.select("column_name", "non_null_count", "min_value", "max_value", "mean_value")


def stddev_stats(df: DataFrame) -> DataFrame:
    """Sample standard deviation of every numeric column; NaN and infinities are ignored."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    prof = table_profile(df.select(*[col_ref(n) for n in numeric]), None, ProfileOptions(distinct="none"))
    return prof.select("column_name", F.col("finite_count").alias("n"), "std_value")


def approx_distinct_profile(df: DataFrame, lg_k: int = 16, exact_below: int = 1000) -> DataFrame:
    """Distinct-value estimates per column from HyperLogLog sketches.

    Each column's sketch is a fixed-size binary buffer (``2^lg_k`` four-bit
    registers, 32 KB at the default), merged map-side, so the pass costs the
    same at any row count and expands no rows. At ``lg_k = 16`` the relative
    standard error is about 0.4 %. Columns whose estimate falls below
    ``exact_below`` are recounted exactly in a second pass that reads only those
    columns; small distinct sets make that pass cheap, and small counts exact.
    """
    roles = column_roles(df.schema)
    approx = df.agg(*profile_aggregates(roles, ProfileOptions(distinct="approx", sketch_lg_k=lg_k))).persist()
    estimates = approx.select(*[F.col(stat_name(r, "distinct")) for r in roles]).first()
    small_names = {r.name for r in roles if estimates[stat_name(r, "distinct")] < exact_below * 1.05}

    def rows(agg: DataFrame, rs: list[ColumnRole]) -> DataFrame:
        total = F.col("total_rows")
        return agg.select(F.inline(F.array(*[
            F.struct(
                F.lit(r.name).alias("column_name"),
                total.alias("total_rows"),
                F.col(stat_name(r, "null")).cast("long").alias("null_count"),
                F.col(stat_name(r, "distinct")).cast("long").alias("approx_distinct"),
                pct_half_up(F.col(stat_name(r, "distinct")), total).alias("approx_uniqueness_pct"),
            )
            for r in rs
        ])))

    parts = []
    large = [r for r in roles if r.name not in small_names]
    if large:
        parts.append(rows(approx, large))
    if small_names:
        narrow = df.select(*[col_ref(r.name) for r in roles if r.name in small_names])
        renumbered = column_roles(narrow.schema)
        exact = narrow.agg(F.count(F.lit(1)).alias("total_rows"),
                           *[F.expr(e) for e in distinct_aggregate_sql(renumbered)],
                           *[F.count_if(F.expr(missing_sql(q(r.name), r.data_type))).alias(stat_name(r, "null"))
                             for r in renumbered])
        parts.append(rows(exact, renumbered))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
