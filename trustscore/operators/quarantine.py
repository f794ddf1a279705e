"""Split rows into clean and quarantined, recording why each held-back row was held.

Row-level rules are plain predicates. The one rule that looks across rows
("this row repeats another one") is decided on grouped copies: identical rows
are counted with a map-side combined ``groupBy`` over all columns, then
re-expanded, the first copy of each group exempt. Re-expansion goes through
chunks of copies spread over the cluster, so a group holding a third of the
table is not regenerated by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustscore.functions import col_ref

REPLAY = "replay"
COPY_CHUNK = 4096


def expand_counts(grouped: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy of each grouped row, with ``copy_no`` from 1 to its count.

    Groups of up to ``chunk`` copies are expanded where they are. Larger ones are first cut into
    chunks, which are hash-spread before each is expanded, so output of a huge group is
    produced by many tasks.
    """
    n = F.col(count_col)
    small = grouped.where(n <= chunk).withColumn("copy_no", F.explode(F.sequence(F.lit(1).cast("long"), n)))
    chunks = grouped.where(n > chunk).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in grouped.columns], F.col("_chunk")))
    first = F.col("_chunk") * chunk + 1
    last = F.least(n, (F.col("_chunk") + 1) * chunk)
    large = spread.withColumn("copy_no", F.explode(F.sequence(first.cast("long"), last.cast("long")))).drop("_chunk")
    return small.unionByName(large)


def quarantine(df: DataFrame, rules: dict[str, Column], flag_replays: bool = True) -> DataFrame:
    """Every input row once, with ``reasons`` (sorted rule names that apply) and ``status``.

    ``status`` is ``clean`` when no rule applies, else ``quarantined``. With
    ``flag_replays`` a row identical to another gets the ``replay`` reason,
    except exactly one row of each group of identical rows.
    """
    cols = df.columns
    if flag_replays:
        grouped = df.groupBy(*[col_ref(c).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
        rows = expand_counts(grouped, "_copies")
        replay = F.col("copy_no") > 1
    else:
        rows = df
        replay = F.lit(False)
    hits = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    hits.append(F.when(replay, F.lit(REPLAY)))
    reasons = F.array_sort(F.array_compact(F.array(*hits)))
    out = rows.select(*[col_ref(c) for c in cols], reasons.alias("reasons"))
    return out.withColumn("status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined")))


def write_quarantine(result: DataFrame, path: str) -> None:
    """Write clean and quarantined rows as two tables, ``status=clean`` and ``status=quarantined``."""
    result.write.mode("errorifexists").partitionBy("status").parquet(path)
