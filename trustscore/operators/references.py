"""References between tables: values that should name a row of another table but find none.

Values are counted before they are looked up, so a value that a third of all rows hold costs one row in
the join, and the referred table is reduced to its distinct keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustscore.config import QualityConfig
from trustscore.functions import col_ref, pct_half_up, penalty_score, severity
from trustscore.operators.spread import join_per_key


@dataclass(frozen=True)
class Reference:
    """``table.column`` refers to ``parent_table.parent_column``."""

    table: str
    column: str
    parent_table: str
    parent_column: str


def referred_values(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Each distinct value of the referring column (null included), its rows ``n``, and whether it is ``missing`` in the other table."""
    values = child.groupBy(col_ref(ref.column).alias("value")).agg(F.count("*").alias("n"))
    keys = parent.select(col_ref(ref.parent_column).alias("value"), F.lit(True).alias("found")).distinct()
    return values.join(keys, "value", "left").select("value", "n", (F.col("value").isNotNull() & F.col("found").isNull()).alias("missing"))


def missing_values(tables: dict[str, DataFrame], refs: list[Reference]) -> dict[Reference, DataFrame]:
    """Per reference the values without a partner and their rows ``n``, kept in the checkpoint folder.

    Finding them shuffles nearly every value of a column with many, so ``reference_checks`` and ``write_orphans`` can share them.
    """
    return {ref: referred_values(tables[ref.table], tables[ref.parent_table], ref).where("missing").select("value", "n").checkpoint() for ref in refs}


def reference_checks(tables: dict[str, DataFrame], refs: list[Reference], cfg: QualityConfig = QualityConfig(),
                     missing: dict[Reference, DataFrame] | None = None) -> DataFrame:
    """One check row per reference: rows and distinct values without a partner, with severity and score.

    Nulls are never bad. An empty table passes. ``missing`` comes from ``missing_values``.
    """
    missing = missing or missing_values(tables, refs)
    out = None
    for ref in refs:
        bad = missing[ref].agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bad_count"), F.count("*").alias("distinct_bad"))
        counts = tables[ref.table].agg(F.count("*").alias("total_rows")).crossJoin(bad)  # one row each
        row = counts.select(F.lit(ref.table).alias("table_name"), F.lit(ref.column).alias("column_name"), F.lit(ref.parent_table).alias("parent_table"),
                            F.lit("consistency").alias("check_type"), "bad_count", "distinct_bad", pct_half_up(F.col("bad_count"), F.col("total_rows")).alias("bad_pct"))
        out = row if out is None else out.union(row)
    return out.select("*", (F.col("bad_count") == 0).alias("passed"), severity(F.col("bad_pct"), cfg).alias("severity"), penalty_score(F.col("bad_pct")).alias("score"))


#: Up to so many missing values are sent to every task, so that the rows themselves need no shuffle.
FEW_VALUES = 200_000


def rows_without_partner(child: DataFrame, ref: Reference, missing: DataFrame) -> DataFrame:
    """The referring rows whose value is one of the ``missing`` ones.

    Few missing values are looked up where the rows are read. With more of them rows are shuffled, and those with one
    value are dealt over tasks by their other columns.
    """
    missing = missing.withColumnRenamed("value", "_value")
    rows = child.select(F.struct("*").alias("_row"), col_ref(ref.column).alias("_value"))
    if missing.count() <= FEW_VALUES:
        return rows.join(F.broadcast(missing), "_value", "left_semi").select("_row.*")
    return join_per_key(rows, missing, ["_value"], F.col("_row"), child.count()).select("_row.*")


def write_orphans(tables: dict[str, DataFrame], refs: list[Reference], path: str, missing: dict[Reference, DataFrame] | None = None) -> dict[Reference, str]:
    """Write the rows without a partner, one table per reference. Returns where each lies. ``missing`` comes from ``missing_values``."""
    missing = missing or missing_values(tables, refs)
    paths = {ref: f"{path.rstrip('/')}/{ref.table}.{ref.column}" for ref in refs}
    for ref, target in paths.items():
        rows_without_partner(tables[ref.table], ref, missing[ref]).write.parquet(target)
    return paths
