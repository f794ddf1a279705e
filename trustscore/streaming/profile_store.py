"""A stored column profile built landing by landing.

Each landing (a month, say) contributes one summary per column that can be merged with others: rows, missing
values, minimum, maximum, mean, sum of squared deviations, and a theta sketch of the distinct values.
Summaries lie in one folder per landing, so summarising a landing again replaces its contribution, and the
order does not matter. The whole profile, or that of any span of months, is then merged from the summaries
alone, without reading the rows again.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.functions import missing_sql, nan_to_null_sql, q, round_half_up, sql_str
from trustscore.operators.profile import sketch_key_sql

_STATS = {"nulls": "long", "nonnull": "long", "min_value": "double", "max_value": "double", "total": "double", "mean": "double",
          "deviations": "double", "sketch": "binary"}
PARTIAL_SCHEMA = "batch string, column_name string, ordinal int, is_numeric boolean, rows long, " + ", ".join(f"{n} {t}" for n, t in _STATS.items())
#: log2 of the hashes a sketch keeps: exact up to 8192 distinct values, then a standard error of 1.1 %.
SKETCH_LG_K = 13


def batch_partials(df: DataFrame, batch: F.Column) -> DataFrame:
    """One summary per (batch, column), from one grouped aggregate over the rows."""
    aggs, structs = ["count(1) AS rows"], []
    for i, f in enumerate(df.schema.fields, start=1):
        c, numeric = q(f.name), isinstance(f.dataType, T.NumericType)
        v = f"CAST({nan_to_null_sql(c, f.dataType)} AS DOUBLE)"
        stats = {"nulls": f"count_if({missing_sql(c, f.dataType)})",
                 "sketch": f"theta_sketch_agg({sketch_key_sql(c, f.dataType)}, {SKETCH_LG_K})"}
        if numeric:
            stats |= {"nonnull": f"count({v})", "min_value": f"min({v})", "max_value": f"max({v})", "total": f"sum({v})", "mean": f"avg({v})",
                      "deviations": f"var_pop({v}) * count({v})"}
        aggs += [f"{a} AS c{i}__{name}" for name, a in stats.items()]
        values = [f"CAST({f'c{i}__{name}' if name in stats else 'NULL'} AS {kind}) AS {name}" for name, kind in _STATS.items()]
        structs.append(f"struct({sql_str(f.name)} AS column_name, {i} AS ordinal, {str(numeric).lower()} AS is_numeric, rows, {', '.join(values)})")
    g = df.groupBy(batch.cast("string").alias("batch")).agg(*map(F.expr, aggs))
    return g.selectExpr("batch", f"inline(array({', '.join(structs)}))")


def update_profile_store(df: DataFrame, batch: F.Column, store: str) -> None:
    """Replace the summaries of every batch present in ``df``; other batches stay as stored."""
    (batch_partials(df, batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(store))


def landing_months(df: DataFrame, received: str) -> list[_dt.date]:
    """The first days of the calendar months in which rows were received."""
    return sorted(r[0] for r in df.select(F.trunc(received, "month")).distinct().collect() if r[0])


def summarise_month(df: DataFrame, received: str, month: _dt.date, store: str) -> None:
    """Summarise the rows received in one calendar month. The range is pushed down to the scan."""
    following = (month + _dt.timedelta(days=31)).replace(day=1)
    day = lambda d: F.lit(d).cast(df.schema[received].dataType)
    update_profile_store(df.where((F.col(received) >= day(month)) & (F.col(received) < day(following))), F.lit(month), store)


def summarise_landings(df: DataFrame, received: str, store: str, at_once: int = 8) -> None:
    """Summarise all rows month by month, each merged into the store on its own. Months are independent jobs; up to ``at_once`` run side by side."""
    df.sparkSession.createDataFrame([], PARTIAL_SCHEMA).write.mode("append").partitionBy("batch").parquet(store)
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda month: summarise_month(df, received, month, store), landing_months(df, received)))


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Summaries merged by column and ``keys``. Squared deviations are put together around the common mean, which keeps their digits."""
    g = parts.groupBy(*keys, "column_name").agg(
        F.min("ordinal").alias("ordinal"), F.max("is_numeric").alias("is_numeric"), F.sum("rows").alias("total_rows"),
        F.sum("nulls").alias("null_count"), F.sum("nonnull").alias("nonnull"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.sum("total").alias("total"), F.expr(f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_LG_K}))").alias("distinct_count"),
        F.collect_list(F.when(F.col("nonnull") > 0, F.struct("nonnull", "mean", "deviations"))).alias("moments"))  # one per landing
    mean = F.when(F.col("nonnull") > 0, F.col("total") / F.col("nonnull"))
    apart = F.aggregate("moments", F.lit(0.0), lambda s, m: s + m["deviations"] + m["nonnull"] * F.pow(m["mean"] - F.col("mean"), F.lit(2.0)))
    return g.withColumn("mean", mean).withColumn("std", F.when(F.col("nonnull") > 1, F.sqrt(apart / (F.col("nonnull") - 1))))


def merged_profile(spark: SparkSession, store: str) -> DataFrame:
    """The whole-table profile from the stored summaries."""
    return _merged(spark.read.schema(PARTIAL_SCHEMA).parquet(store)).select(
        "column_name", "ordinal", F.col("total_rows").cast("long"), F.col("null_count").cast("long"),
        "min_value", "max_value", round_half_up(F.col("mean"), 4).alias("mean_value"), "distinct_count", F.col("std").alias("std_value"))


def trailing_profile(spark: SparkSession, store: str, months: int = 12) -> DataFrame:
    """For every summarised month, the profile of that month and the ``months - 1`` calendar months before it.

    Each summary is sent to the months whose window it lies in; rows are not read.
    """
    parts = spark.read.schema(PARTIAL_SCHEMA).parquet(store).withColumn("own", F.col("batch").cast("date"))
    present = parts.select(F.col("own").alias("month")).distinct()
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("own", k)))
    windows = parts.withColumn("month", ahead).join(present, "month")
    return _merged(windows, "month").select(
        "month", "column_name", "total_rows", "null_count", "distinct_count", F.col("mean").alias("mean_value"), F.col("std").alias("std_value"))
