"""Benchmark decontamination by spaced seeds.

Test items and documents are cut into words. At every word position, fixed masks
pick some of the next words and ignore the others; the hash of the picked words
is a seed. A copied passage in which single words were replaced still shares seeds with its
item, because some mask ignores the replaced words. Documents and items that share a
seed are then laid side by side at the place of the hit, and words that agree
are counted over the item's whole length.

Only Spark's own functions are used. Item seeds are broadcast when their
number is within ``max_broadcast_seeds``; beyond it the join shuffles seeds. Words
of documents are compared only for documents with a hit.

Items with fewer words than ``min_words`` (or than a mask) match where all their words follow one another. Items
of under ``min_phrase`` words say too little for that and match only a document that holds nothing else. Items without
words and null texts match nothing. Rows with equal ids give one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1: the word is hashed; 0: it is ignored.
MASKS = ("1101011", "11100101")


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(tokens: str, masks: tuple[str, ...]) -> Column:
    """array<struct<pos, seed>> of an array column of words."""
    def of(k: int, mask: str) -> Column:
        last = F.size(tokens) - len(mask)
        picked = [j for j, bit in enumerate(mask) if bit == "1"]
        at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(
            i.alias("pos"), F.xxhash64(F.lit(k), *[F.get(F.col(tokens), i + j) for j in picked]).alias("seed")))
    return F.concat(*[of(k, m) for k, m in enumerate(masks)])


def _phrases(tokens: str, lengths: list[int], min_phrase: int) -> Column:
    """The same for whole runs of the given numbers of words; of under ``min_phrase`` words, for whole texts only."""
    def of(n: int) -> Column:
        fits = F.size(tokens) >= n if n >= min_phrase else F.size(tokens) == n
        at = F.when(fits, F.sequence(F.lit(0), F.size(tokens) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(
            i.alias("pos"), F.xxhash64(F.lit(-n), *[F.get(F.col(tokens), i + j) for j in range(n)]).alias("seed")))
    return F.concat(*[of(n) for n in lengths])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.4,
               min_words: int = 8, min_phrase: int = 4, masks: tuple[str, ...] = MASKS,
               max_broadcast_seeds: int = 1_000_000) -> DataFrame:
    """Documents that hold at least ``min_share`` of an item's words in its order.

    Returns one row per document id and item: ``id``, ``item_id``, ``n_matched`` (words that agree at the best
    alignment), ``n_words`` (of the item) and ``first_word`` (where the item would start in the document).
    """
    doc_words = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("tokens"))
    item_words = (items.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("item"))
                  .where(F.size("item") > 0))
    short = F.size("item") < max(min_words, *map(len, masks))
    lengths = sorted(r[0] for r in item_words.where(short).select(F.size("item")).distinct().collect())
    seeds = item_words.where(~short).select("item_id", F.inline(_seeds("item", masks)))
    doc_seeds = _seeds("tokens", masks)
    if lengths:  # a few numbers below ``min_words``
        seeds = seeds.union(item_words.where(short).select("item_id", F.inline(_phrases("item", lengths, max(lengths) + 1))))
        doc_seeds = F.concat(doc_seeds, _phrases("tokens", lengths, min_phrase))
    item_seeds = seeds.select("item_id", F.col("pos").alias("item_pos"), "seed").distinct()
    few = item_seeds.limit(max_broadcast_seeds + 1).count() <= max_broadcast_seeds
    hits = (doc_words.select("id", F.inline(doc_seeds))
            .join(F.broadcast(item_seeds) if few else item_seeds, "seed")
            .select("id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct())
    texts = item_words.select(F.col("item_id").alias("own_id"), "item")
    placed = (hits.join(F.broadcast(texts) if few else texts, F.col("item_id").eqNullSafe(F.col("own_id")))
              .select(F.col("id").alias("hit_id"), "item_id", "shift", "item"))
    aligned = doc_words.join(placed, F.col("id").eqNullSafe(F.col("hit_id")))
    agreeing = F.size(F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                               lambda j: F.get(F.col("tokens"), j + F.col("shift")) == F.get(F.col("item"), j)))
    return (aligned.select("id", "item_id", F.size("item").alias("n_words"), "shift", agreeing.alias("n_matched"))
            .where((F.col("n_matched") >= F.least(F.lit(min_words), "n_words")) & (F.col("n_matched") >= min_share * F.col("n_words")))
            .groupBy("id", "item_id")
            .agg(F.max(F.struct("n_matched", -F.col("shift"), "n_words")).alias("best"))
            .select("id", "item_id", "best.n_matched", "best.n_words", (-F.col("best.col2")).alias("first_word")))
