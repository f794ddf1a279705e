"""Groups of ids that belong together because their rows share a value.

Customers registered twice share an e-mail address or a phone number; chains of such links form one
group. Links are never listed pair by pair: within each shared value, every id is tied to the smallest
one, and the groups are found on these ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustscore.operators.spread import join_per_key


def connected(ties: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the smallest id it is connected with, of every id in ``ties`` (``a``, ``b``).

    Two steps alternate until nothing changes: every id ties its larger neighbours to the smallest one it
    knows, then its smaller neighbours. Long chains shrink by half or more in each round. An id with many neighbours
    is dealt over tasks. Every round is written to the checkpoint folder, so a lost executor costs one round.
    """
    neat = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    ties, before = neat(ties), None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        before, total = state, state[0]
        both = ties.union(ties.select("b", "a"))
        known = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("n"))
        larger = join_per_key(both, known, ["a"], F.col("b"), 2 * total).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = neat(larger)
        known = larger.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        smaller = join_per_key(larger, known, ["a"], F.col("b"), total)
        ties = neat(smaller.select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))))


def identity_groups(rows: DataFrame, id_col: str, shared: dict[str, Column]) -> DataFrame:
    """One row per distinct id: ``id``, ``group_id`` (the smallest id of its group) and ``group_size``.

    ``shared`` names the values that link ids, each compared with its own kind alone. Null and empty values
    link nothing; rows without an id are left out. Ids are compared byte for byte.
    """
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in shared.items()])
    rows = rows.select(F.col(id_col).alias("id"), F.filter(values, lambda v: v["value"] != "").alias("values")).where("id is not null")
    held = rows.select("id", F.inline("values")).distinct().checkpoint()
    first = held.groupBy("kind", "value").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = join_per_key(held.withColumnRenamed("id", "a"), first, ["kind", "value"], F.col("a"), held.count())
    found = connected(ties.select("a", "b"))
    ids = rows.select("id").distinct()
    member = ids.join(found, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id")).checkpoint()
    sizes = member.groupBy("group_id").agg(F.count("*").alias("n"), F.count("*").alias("group_size"))
    return join_per_key(member, sizes, ["group_id"], F.col("id"), member.count()).select("id", "group_id", "group_size")
