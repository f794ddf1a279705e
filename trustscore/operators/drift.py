"""How the columns of a table change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustscore.functions import missing_sql, nan_to_null_sql, q, round_half_up
from trustscore.operators.profile import distinct_value_sql, union_all
from trustscore.operators.roles import column_roles


def monthly_drift(df: DataFrame, received: str) -> DataFrame:
    """One row per month of ``received`` and column: rows, share of nulls, distinct values and mean, and the change of
    share and mean since the nearest earlier month that has rows.

    The table is read once for the counts and once for each column's distinct values, whatever the number of
    months: counting several columns' values together would repeat every row, with all of them, in a task's memory.
    The comparison works on the monthly figures. Rows without a date of receipt are left out.
    """
    month = F.trunc(received, "month").alias("month")
    rows, roles = df.where(F.col(received).isNotNull()), column_roles(df.schema)
    aggs = [F.expr("count(1) AS total_rows")]
    for r in roles:
        aggs.append(F.expr(f"count_if({missing_sql(q(r.name), r.data_type)}) AS nulls{r.ordinal}"))
        if r.is_numeric:
            aggs.append(F.expr(f"avg({nan_to_null_sql(q(r.name), r.data_type)}) AS mean{r.ordinal}"))
    wide = rows.groupBy(month).agg(*aggs)
    distinct = union_all([rows.groupBy(month).agg(F.expr(f"count(DISTINCT {distinct_value_sql(r)}) AS distinct_count")).withColumn("ordinal", F.lit(r.ordinal))
                          for r in roles])
    hundredths = lambda r: F.expr(f"(20000 * nulls{r.ordinal} + total_rows) div (2 * total_rows)")
    per_column = F.inline(F.array(*[F.struct(
        F.lit(r.name).alias("column_name"), F.lit(r.ordinal).alias("ordinal"), hundredths(r).alias("null_hundredths"),
        (round_half_up(F.col(f"mean{r.ordinal}"), 4) if r.is_numeric else F.lit(None).cast("double")).alias("mean_value")) for r in roles]))
    figures = wide.select("month", "total_rows", per_column).join(distinct, ["month", "ordinal"])
    before = Window.partitionBy("ordinal").orderBy("month")  # one row per month
    return figures.select(
        "month", "column_name", "total_rows", (F.col("null_hundredths") / 100.0).cast("double").alias("null_pct"), "distinct_count", "mean_value",
        ((F.col("null_hundredths") - F.lag("null_hundredths").over(before)) / 100.0).cast("double").alias("null_pct_change"),
        (F.col("mean_value") - F.lag("mean_value").over(before)).alias("mean_change"))
