"""Similarity join of documents by the Jaccard similarity of their word n-grams.

A document is the set of its distinct word n-grams. Two documents are linked when the
similarity of their sets reaches the threshold; linked documents form classes.

1. *Signatures.* One pass over the texts makes a small row per document: size of the set,
   a hash of the set, a bitmap into which all n-grams are hashed, and tile keys made of minima of
   hashed n-grams. Documents with equal sets are one node from here on.
2. *Tiles.* Nodes with an equal key and sizes that allow the similarity meet in a tile. The number of tiles
   follows from the threshold: two sets at it miss each other in all tiles with a chance below 0.00001,
   closer ones with far less.
3. *Stars, then the rest.* Each node is first compared with one node of its tiles, then with one
   of another part. That joins groups of thousands of copies by a number of comparisons in proportion to
   their size. Then the remaining pairs of a tile that are not yet in one class are compared.
4. *Bounds, then exact.* Bits set in one bitmap only prove n-grams that the other set lacks, which
   bounds the overlap from above. For the remaining pairs, n-grams that no other remaining document has are left
   out of the bound, so edited copies too far from each other are told apart without pairing them. Pairs
   within the bound are decided by intersecting the sorted arrays of n-gram hashes.

Null texts and texts without words have an empty set and link with nothing. Texts with
fewer words than ``n`` have one n-gram, all their words. Rows with equal ids are linked through
their id, whatever their texts. Null ids take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustscore.llm import hashing
from trustscore.llm.components import components
from trustscore.sources.sinks import work_path

MISSED, MINIMA, WORDS64 = 0.00001, 100, 16
_SIGNATURE = "id long, n long, set_hash binary, bitmap array<long>, tiles array<long>"


@lru_cache
def tiling(percent: int) -> tuple[int, int]:
    """How many tiles, of how many minima each, miss a pair at the threshold with a chance of at most ``MISSED``.

    More minima in a tile keep unlike sets apart: as many as ``MINIMA`` in all allow.
    """
    similarity = min(max(percent, 1), 99) / 100
    tiles = lambda rows: math.ceil(math.log(MISSED) / math.log1p(-similarity**rows))
    rows = max(r for r in range(1, MINIMA) if r == 1 or r * tiles(r) <= MINIMA)
    return tiles(rows), rows


@lru_cache
def _factors(minima: int) -> np.ndarray:
    return np.random.default_rng(4).integers(0, 1 << 32, (2, minima, 1), dtype=np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray, percent: int) -> tuple[int, bytes, np.ndarray, np.ndarray]:
    """Size, set hash, bitmap and tile keys of one set of n-gram hashes."""
    low, (tiles, rows) = shingles.astype(np.uint32), tiling(percent)
    factors, least = _factors(tiles * rows), np.full(tiles * rows, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):
        mixed = (low[i:i + 4096] ^ factors[1]) * factors[0]
        least = np.minimum(least, (mixed ^ (mixed >> np.uint32(15))).min(axis=1))
    bands = least.reshape(tiles, rows).astype(np.uint64)
    keys = hashing.mix(np.arange(tiles, dtype=np.uint64) + np.uint64(1))
    for k in range(rows):
        keys = hashing.mix(keys * np.uint64(31) + bands[:, k])
    bits = np.zeros(WORDS64 * 64, np.uint8)
    bits[(shingles >> np.uint64(40)) % np.uint64(len(bits))] = 1
    total = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(hashing.mix(shingles)), len(shingles)], np.uint64)
    return len(shingles), total.tobytes(), np.packbits(bits, bitorder="little").view(np.int64), keys.view(np.int64)


def signatures(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """One signature per document; size 0 and no tiles for documents without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int64())
        for batch in batches:
            ids, done = batch.column(0), 0
            for texts in hashing.slices(batch.column(1)):
                words, at = hashing.words(texts)
                rows = [signature(hashing.shingle_set(words[a:b], n), percent) if b > a else (0, None, [], [])
                        for a, b in zip(at, at[1:])]
                size, whole, bitmap, tiles = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids[done:done + len(rows)], pa.array(size, pa.int64()), pa.array(whole, pa.binary()),
                     pa.array(bitmap, kind), pa.array(tiles, kind)], ["id", "n", "set_hash", "bitmap", "tiles"])
                done += len(rows)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, _SIGNATURE)


def _similar(a: Column, b: Column, n: int, percent: int) -> Column:
    """Whether two texts' sets reach the similarity, by intersecting their sorted arrays."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out, last = [], (None, None)
            for x, y in zip(left, right):
                own = x.as_py()
                if own != last[0]:  # rows come sorted by the left text's id
                    last = own, _set_of(x, n)
                other = _set_of(y, n)
                shared = len(np.intersect1d(last[1], other, assume_unique=True))
                out.append(100 * shared >= percent * (len(last[1]) + len(other) - shared))
            yield pa.array(out, pa.bool_())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "boolean")(a, b)


def _set_of(text: pa.Scalar, n: int) -> np.ndarray:
    return hashing.shingle_set(hashing.words(pa.array([text.as_py()], pa.string()))[0], n)


def _reaches(most: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes reach the similarity if they share at most ``most`` n-grams."""
    return 100 * most >= percent * (n_a + n_b - most)


def _lacking(bits: Column, other: Column) -> Column:
    """How many bits only the first bitmap has."""
    return F.aggregate(F.zip_with(bits, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda s, x: s + x)


def _texts_of(ids: DataFrame, texts: DataFrame, max_broadcast_ids: int) -> DataFrame:
    few = ids.limit(max_broadcast_ids + 1).count() <= max_broadcast_ids
    return texts.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def _own_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """Per id with n-grams that no other of these texts has: their number (``own``) and bitmap (``own_bits``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for piece in hashing.slices(batch.column(1)):
                words, at = hashing.words(piece)
                sets = [hashing.shingle_set(words[a:b], n) for a, b in zip(at, at[1:])]
                ids = np.repeat(batch.column(0)[done:done + len(sets)].to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "ngram"])
                done += len(sets)

    alone = (texts.select("id", "text").mapInArrow(run, "id long, ngram long")
             .groupBy("ngram").agg(F.count("*").alias("k"), F.min("id").alias("id")).where("k = 1")
             .withColumn("bit", (F.shiftrightunsigned("ngram", 40) % (WORDS64 * 64)).cast("int")))
    word = lambda k: F.bit_or(F.when(F.col("bit").between(64 * k, 64 * k + 63), F.expr("shiftleft(1L, bit % 64)")).otherwise(F.lit(0)))
    return alone.groupBy("id").agg(F.count("*").alias("own"), F.array(*map(word, range(WORDS64))).alias("own_bits"))


def _remaining_pairs(open_tiles: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, percent: int, max_broadcast_ids: int) -> DataFrame:
    """Pairs (``a``, ``b``) of a tile, in different parts, whose bounds allow the similarity.

    Members of a tile's largest part are not paired with each other, and a document is only paired with sizes
    at which some member of the tile shares enough n-grams with others.
    """
    ids = open_tiles.select("id").distinct()
    single = nodes.groupBy("id").count().where("count = 1")  # texts with equal ids could not be told apart here
    own = _own_ngrams(_texts_of(ids.join(single, "id", "left_semi").checkpoint(), texts, max_broadcast_ids), n)
    known = (nodes.select("id", "n", "bitmap").join(ids, "id", "left_semi").join(own, "id", "left")
             .select("id", "n", "bitmap", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"),
                     F.when(F.col("own").isNull(), F.col("bitmap")).otherwise(
                         F.zip_with("bitmap", "own_bits", lambda x, y: x.bitwiseAND(F.bitwise_not(y)))).alias("bits")))
    members = open_tiles.select("tile", "id", "n", "part").join(known, ["id", "n"]).checkpoint()
    homes = (members.groupBy("tile", "part").count().groupBy("tile").agg(F.max_by("part", F.struct("count", "part")).alias("home")))
    sizes = members.groupBy("tile", F.col("n").alias("n_b")).agg(F.max("shared").alias("most"))
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("part", "shared", "bits", "bitmap")]
    left = (members.join(homes, "tile").where("part <> home").join(sizes, "tile")
            .where(_reaches(F.least("shared", "most"), F.col("n"), F.col("n_b"), percent))
            .select("tile", F.col("id").alias("a"), F.col("n").alias("n_a"), "n_b", "home", *side("a")))
    right = members.select("tile", F.col("id").alias("b"), F.col("n").alias("n_b"), *side("b"))
    most = F.least(F.col("shared_a") - _lacking(F.col("bits_a"), F.col("bitmap_b")),
                   F.col("shared_b") - _lacking(F.col("bits_b"), F.col("bitmap_a")))
    return (left.join(right, ["tile", "n_b"]).where("part_a <> part_b and (part_b = home or a > b)")
            .where(_reaches(F.least("shared_a", "shared_b"), F.col("n_a"), F.col("n_b"), percent))
            .where(_reaches(most, F.col("n_a"), F.col("n_b"), percent))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, percent: int, max_broadcast_ids: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are linked."""
    of = lambda side: nodes.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bitmap").alias(f"bits_{side}"))
    most = F.least(F.col("n_a") - _lacking(F.col("bits_a"), F.col("bits_b")), F.col("n_b"))
    near = (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(_reaches(most, F.col("n_a"), F.col("n_b"), percent)).select("a", "b").checkpoint())
    ids = near.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    needed = _texts_of(ids, texts, max_broadcast_ids)
    side = lambda c: needed.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    return near.join(side("b"), "b").join(side("a"), "a").where(_similar(F.col("text_a"), F.col("text_b"), n, percent)).select("a", "b")


def _open_tiles(tiles: DataFrame, parts: DataFrame) -> DataFrame:
    """Tiles whose documents are not all in one part yet, with a document of the first part (``lo``) and the last (``hi``)."""
    placed = tiles.join(parts, "id", "left").select("tile", "id", "n", F.coalesce("component", "id").alias("part"))
    ends = placed.groupBy("tile").agg(F.min(F.struct("part", "id")).alias("lo"), F.max(F.struct("part", "id")).alias("hi"))
    return placed.join(ends.where("lo.part <> hi.part"), "tile")


def link(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
         max_broadcast_ids: int = 1_000_000) -> DataFrame:
    """Classes of documents linked at a similarity of ``percent`` % or more of their word ``n``-grams.

    Returns one row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to, its own included. Up to ``max_broadcast_ids`` ids are broadcast to pick the texts to compare; more are joined by shuffling.
    """
    spark = docs.sparkSession
    store = work_path(spark, "signatures")
    signatures(docs, n, percent, id_col, text_col).write.parquet(f"{store}/documents")
    made = spark.read.parquet(f"{store}/documents")
    sets = made.where("n > 0 and id is not null")
    (sets.groupBy("set_hash").agg(F.min_by(F.struct("id", "n", "bitmap", "tiles"), "id").alias("node")).select("set_hash", "node.*")
     .write.parquet(f"{store}/nodes"))
    nodes = spark.read.parquet(f"{store}/nodes")
    twins = (sets.select(F.col("id").alias("a"), "set_hash").join(nodes.select(F.col("id").alias("b"), "set_hash"), "set_hash")
             .where("a <> b").select("a", "b"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    tiles = nodes.select("id", "n", F.explode("tiles").alias("tile"))
    shared = tiles.groupBy("tile").agg(F.min("id").alias("b"), F.count("*").alias("k")).where("k > 1").select("tile", "b")
    tiles = tiles.join(shared, "tile").checkpoint()
    # Similar documents meet in many tiles: each is compared with the smallest id that it meets most often.
    stars = (tiles.where("id <> b").groupBy(F.col("id").alias("a"), "b").count()
             .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))
    links = _verified(stars, nodes, texts, n, percent, max_broadcast_ids).distinct().checkpoint()

    # Copies that differ too much from that one mostly link with another member of their group: each is
    # compared with one document of another part that it meets often. Where links lead in two steps tells parts apart.
    onward = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
    led = links.join(onward, "b", "left").groupBy(F.col("a").alias("id")).agg(F.min(F.coalesce("c", "b")).alias("component"))
    others = (_open_tiles(tiles, led).withColumn("b", F.when(F.col("part") != F.col("lo.part"), F.col("lo.id")).otherwise(F.col("hi.id")))
              .groupBy(F.col("id").alias("a"), "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))
    links = links.union(_verified(others, nodes, texts, n, percent, max_broadcast_ids)).checkpoint()

    open_tiles = _open_tiles(tiles, components(links)).checkpoint()
    rest = _remaining_pairs(open_tiles, nodes, texts, n, percent, max_broadcast_ids)
    more = _verified(rest, nodes, texts, n, percent, max_broadcast_ids)
    classes = components(links.union(more).union(twins))
    return (made.select("id", F.col("n").alias("n_shingles")).join(classes, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
