"""A join that stays even when one key holds a large share of the rows.

Joining rows with a table that has one row per key sends all rows of a key to one task. Spark's own skew
handling splits such a key only where both sides come straight from a shuffle, which a table of counts per
key does not. Here the few keys with more rows than a task should take are found from the counts, marked by a
broadcast join, and dealt over several tasks, with a copy of the key's row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], by: Column, total: int, n: str = "n", limit: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which has one row per key and the number ``n`` of ``rows`` with it.

    ``by`` deals the rows of a large key over tasks; its hash should differ between them and must not change when a
    task is repeated, so take a column, not a random number. ``total`` is the number of rows. Keys of more than ``limit`` rows are
    split; by default that is a quarter of an even share of a shuffle partition, so that there are at most four such
    keys per partition and their list is small enough to broadcast. Null keys match nothing. ``n`` is left out of the result.
    """
    if limit is None:
        limit = max(1000, total // (4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    pieces = F.ceil(F.col(n) / limit).cast("int")
    large = per_key.where(F.col(n) > limit).select(*keys, pieces.alias("_pieces"))
    dealt = rows.join(F.broadcast(large), keys, "left").withColumn(
        "_piece", F.coalesce(F.pmod(F.xxhash64(by), F.col("_pieces")).cast("int"), F.lit(0))).drop("_pieces")
    copied = per_key.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.greatest(pieces, F.lit(1)) - 1))).drop(n)
    return dealt.join(copied, [*keys, "_piece"]).drop("_piece")
