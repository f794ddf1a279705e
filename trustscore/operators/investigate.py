"""Investigation queries: pull out and summarise the rows behind a quality finding.

Each is a typed operator for one shape of follow-up question (first rows,
null rows, repeated rows, counts, summaries, value frequencies, negative
rows, top rows, filters). Row-returning operators take ``max_rows`` and
break ties explicitly, so their output is deterministic. Limits here are the
feature: they are the row limit of an interactive answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.functions import col_ref, groupable, is_missing, nan_to_null, parse_iso_date, pct_half_up

DEFAULT_MAX_ROWS = 100


def _ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k. The window runs over k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in key order, with their rank."""
    keys = order_by or [df.columns[0]]
    return _ranked(df, [col_ref(k).asc_nulls_first() for k in keys], n)


def null_rows(df: DataFrame, column: str, max_rows: int = DEFAULT_MAX_ROWS,
              order_by: list[str] | None = None) -> DataFrame:
    """Rows where ``column`` is null, smallest keys first, with the total number of such rows."""
    keys = order_by or [df.columns[0]]
    hit = df.filter(col_ref(column).isNull())
    total = hit.agg(F.count(F.lit(1))).first()[0]
    top = hit.orderBy(*[col_ref(k).asc_nulls_first() for k in keys]).limit(max_rows)
    return top.withColumn("null_total", F.lit(total).cast("long"))


def any_null_rows(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, order_by: list[str] | None = None) -> DataFrame:
    """Rows with a null (or NaN) in any column, smallest keys first, with how many columns are null."""
    keys = order_by or [df.columns[0]]
    flags = [F.when(is_missing(col_ref(f.name), f.dataType), 1).otherwise(0) for f in df.schema.fields]
    counted = df.withColumn("null_columns", reduce(lambda a, b: a + b, flags).cast("int"))
    hit = counted.filter(F.col("null_columns") > 0)
    return hit.orderBy(*[col_ref(k).asc_nulls_first() for k in keys]).limit(max_rows)


def duplicate_rows(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Each row that occurs more than once, with ``copies`` = how many times."""
    keys = [groupable(col_ref(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    if max_rows is not None:
        out = out.orderBy(F.col("copies").desc(), *[col_ref(c).asc_nulls_first() for c in df.columns]).limit(max_rows)
    return out


def count_rows(df: DataFrame, where: Column | None = None, distinct_of: str | None = None,
               where_name: str = "filtered_rows", distinct_name: str = "distinct_values") -> DataFrame:
    """Row count, optionally with a filtered count and a distinct count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    if where is not None:
        aggs.append(F.count_if(where).cast("long").alias(where_name))
    if distinct_of is not None:
        aggs.append(F.count_distinct(col_ref(distinct_of)).alias(distinct_name))
    return df.agg(*aggs)


def column_summary(df: DataFrame, column: str, suffix: str | None = None) -> DataFrame:
    """Count, mean, minimum and maximum of one column, ignoring null and NaN."""
    f = df.schema[column]
    v = nan_to_null(col_ref(column), f.dataType).cast("double")
    s = suffix or column
    return df.agg(F.count(v).alias("n"), F.avg(v).alias(f"avg_{s}"), F.min(v).alias(f"min_{s}"),
                  F.max(v).alias(f"max_{s}"))


def value_counts(df: DataFrame, column: str, limit: int = 20) -> DataFrame:
    """Most frequent values of a column, highest count first, null being one value."""
    counts = df.groupBy(col_ref(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))
    return _ranked(counts, [F.col("count").desc(), col_ref(column).asc_nulls_first()], limit)


def negative_rows(df: DataFrame, column: str, max_rows: int = DEFAULT_MAX_ROWS,
                  order_by: list[str] | None = None) -> DataFrame:
    """Rows where a measure is below zero (null and NaN are not), with the total of such rows."""
    keys = order_by or [df.columns[0]]
    hit = df.filter(col_ref(column) < 0)
    total = hit.agg(F.count(F.lit(1))).first()[0]
    top = hit.orderBy(*[col_ref(k).asc_nulls_first() for k in keys]).limit(max_rows)
    return top.withColumn("negative_total", F.lit(total).cast("long"))


def grouped_measure(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Rows, values used, sum and mean of a measure per group (groups exactly as stored)."""
    f = df.schema[measure]
    v = nan_to_null(col_ref(measure), f.dataType).cast("double")
    return df.groupBy(col_ref(group).alias(group)).agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"),
        F.sum(v).alias(f"sum_{measure}"), F.avg(v).alias(f"avg_{measure}"))


def top_k_rows(df: DataFrame, column: str, k: int = 10, tie_break: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest value of ``column`` (null and NaN ignored), ranked."""
    f = df.schema[column]
    kept = df.filter(~is_missing(col_ref(column), f.dataType))
    order = [col_ref(column).desc()] + [col_ref(c).asc_nulls_first() for c in (tie_break or [])]
    return _ranked(kept, order, k)


def filter_rows(df: DataFrame, equals: dict[str, object] | None = None,
                year_of: tuple[str, int] | None = None, before: tuple[str, str] | None = None) -> DataFrame:
    """Rows matching exact equalities, a calendar year of a text date and a before-date bound."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (col_ref(c) == F.lit(v))
    if year_of is not None:
        c, year = year_of
        cond = cond & (F.year(parse_iso_date(col_ref(c))) == F.lit(year))
    if before is not None:
        c, day = before
        cond = cond & (parse_iso_date(col_ref(c)) < F.to_date(F.lit(day)))
    return df.filter(cond)


def group_share(df: DataFrame, group: str, measure: str, top: int = 10) -> DataFrame:
    """How concentrated rows are on the busiest groups: rows, share of all rows and measure total.

    The grand total is one number taken from a global aggregate; only the
    ``top`` groups are ranked.
    """
    f = df.schema[measure]
    total = df.agg(F.count(F.lit(1))).first()[0]
    v = nan_to_null(col_ref(measure), f.dataType).cast("double")
    g = df.groupBy(col_ref(group).alias(group)).agg(F.count(F.lit(1)).alias("rows"),
                                                    F.sum(v).alias(f"{measure}_sum"))
    g = g.withColumn("row_pct", pct_half_up(F.col("rows"), F.lit(total)))
    ranked = _ranked(g, [F.col("rows").desc(), col_ref(group).asc_nulls_first()], top)
    return ranked.select("rank", group, "rows", "row_pct", f"{measure}_sum")


def lag_by_month(df: DataFrame, event_date: str, arrived_at: str) -> DataFrame:
    """How late rows land after their event date, per event month (null month: no valid date)."""
    day = parse_iso_date(col_ref(event_date))
    lag = F.datediff(F.to_date(col_ref(arrived_at)), day)
    return (df.select(F.trunc(day, "month").alias("month"), lag.alias("lag_days"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag_days") > 1).alias("late_rows"),
                 F.count_if(F.col("lag_days") < 0).alias("early_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def rule_violations(df: DataFrame, rules: dict[str, Column], key: list[str]) -> DataFrame:
    """Rows that break at least one row-level rule, with the sorted names of the rules broken."""
    hits = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    broken = F.array_sort(F.array_compact(F.array(*hits)))
    return (df.select(*[col_ref(k) for k in key], broken.alias("rules"))
            .filter(F.size("rules") > 0))


STRING = T.StringType()


def value_formats(df: DataFrame) -> DataFrame:
    """The formats in which each text column's values are written, all columns in one pass.

    A format keeps white space and signs; each run of letters becomes ``A`` and each run of the digits 0-9 becomes ``9``. Null values
    have the format null. ``example`` is the smallest value in byte order.
    """
    total = df.count()
    texts = F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), col_ref(f.name).alias("value"))
                               for f in df.schema.fields if isinstance(f.dataType, T.StringType)]))
    form = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "A"), "[0-9]+", "9")
    found = df.select(texts).groupBy("column_name", form.alias("format")).agg(F.count("*").alias("value_rows"), F.min("value").alias("example"))
    return found.select("column_name", "format", "value_rows", pct_half_up(F.col("value_rows"), F.lit(total)).alias("row_pct"), "example")
