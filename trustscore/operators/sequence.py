"""Ordered numbering and previous-row lookups that do not pile a hot key into one task.

Spark's window functions put every row of a partition key into one task, and
a window without a key puts the whole table into one. Both are avoided here:

* ``global_sequence`` numbers rows 1..n in a total order using the
  distributed range sort of ``orderBy`` and per-partition offsets.
* ``with_previous`` finds each row's predecessor within a key. Rows are split
  into (key, bucket) groups, where the bucket (a day, say) grows with the
  order; each group gets its predecessor from a small per-bucket summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID_SHIFT = 33


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage through the cluster's checkpoint folder, so that recomputing a
    lost partition cannot see a different sort."""
    return df.checkpoint(eager=True)


def global_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Number rows 1..n in the given total order.

    Returns the numbered rows and a one-row frame with the total count. Only
    one row per sort partition reaches the offsets table, which is why it can
    be broadcast: its size is the number of partitions, not of rows.
    """
    ordered = _materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), _PID_SHIFT)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), pid == F.col("_pid"), "inner")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT)
    out = numbered.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_mid", "_pid", "_offset")
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total"))
    return out, total


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  carry: list[str]) -> DataFrame:
    """Add ``seq`` (1.. within each key, in ``order``) and ``prev`` (struct of the
    previous row's ``order`` and ``carry`` columns, null for the first).

    ``bucket`` must not decrease along ``order`` (the date of the first order
    column, for instance). A null key value is a key of its own.
    """
    payload = F.struct(*[F.col(c) for c in order + [c for c in carry if c not in order]])
    b = df.withColumn("_bucket", bucket).withColumn("_row", payload)
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max("_row").alias("_last"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    summary = per_bucket.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_b"),
        F.lag("_last").over(wk).alias("_prev_last"),
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    cond = reduce(lambda a, c: a & c,
                  [b[k].eqNullSafe(summary[f"_k_{k}"]) for k in keys] + [b["_bucket"] == summary["_b"]])
    joined = b.join(summary, cond, "inner")
    wb = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rn = F.row_number().over(wb)
    lagged = F.lag("_row").over(wb)
    out = joined.select(*[F.col(c) for c in df.columns],
                        (F.col("_offset") + rn).cast("long").alias("seq"),
                        F.when(rn == 1, F.col("_prev_last")).otherwise(lagged).alias("prev"))
    return out
