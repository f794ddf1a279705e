"""Phrases whose words stand together far more often than apart, mined separately for each language.

1. Words are counted with Spark's own functions. Only words that reach the least count of a phrase get an
   id, since no frequent phrase holds a rarer word; the ids are stored as sorted hash arrays that
   workers map into memory (see ``hash_store``), so they never pass through the driver.
2. Every task turns its texts into ids and counts runs of two and three words in counting quotient filters, one
   per shard. A phrase that fills a third of the corpus is one counter in each of them.
3. One task per shard merges its filters and keeps the frequent phrases. The number of shards follows the
   number of words, so that a shard fits a task at any size.
4. Spark joins each phrase with the counts of its parts, scores it and ranks it. All arithmetic is on whole numbers.

A-Z count as a-z. A null text has no words, a null language counts as ``und``. Repeated rows count each
time. Long texts are worked through in pieces that end between phrases. Words are looked up by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustscore.llm import hash_store, hashing, quotient_filter
from trustscore.llm.line_dedup import LOWER, UPPER
from trustscore.operators.sequence import global_sequence

BLANK, BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
_WORD_GAPS = r"[\x20\x09.,;:!?\x0A-\x0D]+"
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_GAP, _IS_BREAK = (np.isin(np.arange(256), list(signs)) for signs in (BLANK + BREAK, BREAK))
#: Phrases that a task counts before it sends them on, and that a shard holds, repeated ones included.
_TASK_PHRASES, _SHARD_PHRASES = 1 << 21, 1 << 22


def _pieces(data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cuts of about ``size`` bytes that end at a break, so that no phrase is cut."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data):
            breaks = np.flatnonzero(_IS_BREAK[data[end:end + 65536]])
            if len(breaks):
                end += int(breaks[0]) + 1
                break
            end += 65536
        end = min(end, len(data))
        yield start, end
        start = end


def _words(texts: pa.Array, langs: pa.Array, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, told apart by language, and the number of the phrase that each stands in."""
    parts = [t.as_py() or b"" for t in texts.cast(pa.large_binary())]
    data = np.frombuffer((b"\n".join(parts) + b"\n").translate(_FOLD), np.uint8)
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    lang = langs.to_numpy(zero_copy_only=False).view(np.uint64)
    for a, b in _pieces(data, size):
        own = data[a:b]
        change = np.flatnonzero(np.diff(_IS_GAP[own], prepend=True, append=True))
        first, last = change[::2], change[1::2]
        total, factor = hashing.prefix_hashes(own)
        word = (total[last] - total[first]) * factor[first]
        of = np.searchsorted(starts, first + a, "right") - 1
        yield hashing.mix(hashing.mix(word) ^ lang[of]), np.cumsum(_IS_BREAK[own])[first]


def _store_words(words: DataFrame, path: str, n: int) -> tuple[int, dict[int, str]]:
    """Write the ids of all words as sorted hash arrays. Returns the bits of a range, and the files by range."""
    bits = max(1, (n >> 21).bit_length())
    folder = hash_store.mounted(path)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = np.concatenate([k for k, _ in _words(batch.column(1), batch.column(2))])
                yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(64 - bits)).astype(np.int64)), pa.array(keys.view(np.int64)), batch.column(0)],
                                                 ["range", "key", "id"])

    def save(rows: pa.Table) -> pa.Table:
        keys, ids = rows["key"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        order = np.argsort(keys)
        return pa.table({"range": rows["range"][:1], "name": [hash_store.save(folder, keys[order], ids[order])]})

    rows = words.select("id", "word", F.xxhash64("lang").alias("lang")).mapInArrow(hashed, "range long, key long, id long")
    files = rows.groupBy("range").applyInArrow(save, "range long, name string").collect()  # one row per file
    return bits, {f.range: f.name for f in files}


def _count_phrases(docs: DataFrame, path: str, bits: int, files: dict[int, str], layout: quotient_filter.Layout, least: int) -> DataFrame:
    """Runs of two words (``a`` is 0) and three words, as ids ``a``, ``b`` and ``c``, found at least ``least`` times."""
    folder = hash_store.mounted(path)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        left, right, counts = quotient_filter.counted(*(np.concatenate(x) for x in zip(*held)), layout.half)
        shard = layout.shard(left)
        at = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else np.zeros(0, int)
        ends = np.append(at[1:], len(shard))
        filters = [quotient_filter.pack(layout, left[i:j], right[i:j], counts[i:j]) for i, j in zip(at, ends)]
        return pa.RecordBatch.from_arrays([pa.array(shard[at].astype(np.int64)), pa.array(filters, pa.binary())], ["shard", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = hash_store.Table(folder, bits, files), []
        for batch in batches:
            for keys, phrase in _words(batch.column(0), batch.column(1)) if len(batch) else ():
                ids = table.find(keys)[:, 0].astype(np.uint64)
                pair = (phrase[1:] == phrase[:-1]) & (ids[1:] > 0) & (ids[:-1] > 0)
                two, three = np.flatnonzero(pair), np.flatnonzero(pair[1:] & pair[:-1])
                a = np.concatenate([np.zeros(len(two), np.uint64), ids[three]])
                b, c = (np.concatenate([ids[two + k], ids[three + k + 1]]) for k in (0, 1))
                held.append(quotient_filter.counted(*layout.permute(a, b, c), None, layout.half))
                if sum(len(h[0]) for h in held) > _TASK_PHRASES:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        left, right, counts = quotient_filter.merge(layout, key[0].as_py(), rows["filter"].to_pylist())
        often = counts >= least
        ids = layout.restore(left[often], right[often])
        return pa.table({n: v.astype(np.int64) for n, v in zip("abcf", (*ids, counts[often]))})

    texts = docs.select("text", F.xxhash64("lang").alias("lang"))
    return texts.mapInArrow(count, "shard long, filter binary").groupBy("shard").applyInArrow(merged, "a long, b long, c long, f long")


def exact_score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` on whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(a) * wide(a)), wide(left) * wide(right))


def mine(docs: DataFrame, path: str, text_col: str = "text", lang_col: str = "lang", least: int = 10, absorbed_percent: int = 50,
         most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two and three words per language, among those found at least ``least`` times.

    A phrase counts ``a`` times. It is scored by the cut into two parts, found ``l`` and ``r`` times, that has the lowest
    ``a * a / (l * r)`` in millionths. A phrase that stands in one longer phrase at least ``absorbed_percent`` of its times is left out.
    ``path`` is a fresh folder for the word ids. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    word = F.explode(F.split(F.translate("text", UPPER, LOWER), _WORD_GAPS))
    counts = docs.select("lang", word.alias("word")).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("f"))
    kept = counts.groupBy("lang", F.when(F.col("f") >= least, F.col("word")).alias("word")).agg(F.sum("f").alias("f")).checkpoint()
    totals = kept.groupBy("lang").agg(F.sum("f").alias("n"))
    numbered, total = global_sequence(kept.where("word is not null"), [F.col("lang"), F.col("word")], "id")
    words = numbered.select("id", "lang", "word", "f").checkpoint()
    vocabulary, tokens = total.first()[0], kept.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    if vocabulary >= 1 << 31:
        raise ValueError("more than 2**31 frequent words: raise the least count")
    bits, files = _store_words(words, path, vocabulary)
    layout = quotient_filter.Layout(max(1, vocabulary.bit_length()), max(0, (2 * tokens // _SHARD_PHRASES).bit_length()))
    phrases = _count_phrases(docs, path, bits, files, layout, least).checkpoint()

    single = words.select("id", "lang", "f")
    pairs = phrases.where("a = 0").select("b", "c", "f")
    triples = phrases.where("a > 0")
    side = lambda df, names, ids: df.select(*[F.col(c).alias(ids[c]) for c in ids]).withColumnRenamed("f", names)
    parts = (triples.join(side(pairs, "f_ab", {"b": "a", "c": "b", "f": "f"}), ["a", "b"]).join(side(pairs, "f_bc", {"b": "b", "c": "c", "f": "f"}), ["b", "c"])
             .join(side(single, "f_a", {"id": "a", "lang": "lang", "f": "f"}), "a").join(side(single, "f_c", {"id": "c", "f": "f"}), "c"))
    cut = lambda k, left, right: F.struct(exact_score(F.col("f"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                                          F.col(left).alias("l"), F.col(right).alias("r"))
    longer = parts.select("lang", "a", "b", "c", "f", F.least(cut(1, "f_a", "f_bc"), cut(2, "f_ab", "f_c")).alias("cut"))
    inside = triples.select("f", F.explode(F.array(F.struct(F.col("a").alias("b"), F.col("b").alias("c")), F.struct("b", "c"))).alias("p"))
    inside = inside.groupBy("p.b", "p.c").agg(F.max("f").alias("longest"))
    free = pairs.join(inside, ["b", "c"], "left").where(F.expr(f"longest is null or 100 * longest < {absorbed_percent} * f"))
    shorter = (free.join(side(single, "f_b", {"id": "b", "lang": "lang", "f": "f"}), "b").join(side(single, "f_c", {"id": "c", "f": "f"}), "c")
               .select("lang", F.lit(0).cast("long").alias("a"), "b", "c", "f", cut(1, "f_b", "f_c").alias("cut")))
    # Words are looked up for the best phrases alone, ties at the limit included.
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"))
    top = longer.union(shorter).withColumn("place", F.rank().over(best)).where(F.col("place") <= most).drop("place")
    for c in "abc":
        top = top.join(words.select(F.col("id").alias(c), F.col("word").alias(f"word_{c}")), c, "left")
    top = top.withColumn("phrase", F.concat_ws(" ", "word_a", "word_b", "word_c"))
    rank = F.row_number().over(best.orderBy(F.desc("cut.score"), F.desc("f"), "phrase"))
    return (top.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"))
