"""Line dedup: lines that many documents share stay in one of them only.

Texts are cut into lines, each line is reduced to a key (outer white space
stripped, A-Z lower-cased) and hashed to 128 bits. Keys are counted by the
distinct documents that hold them; a line whose key reaches the threshold is
dropped everywhere but in the document with the largest id that holds it.

Whole texts are read once for the counts and once for the result. The counts
shuffle hashes only, a document's repeated lines count once before the
shuffle, and a line that a third of all documents share is counted by partial
sums on every task.

Rows with the same id count as one document. A null text is one empty line;
empty and short lines always stay. A null id is no document for the counts, and
its frequent lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    """The lines of a text, empty ones included."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same line."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all but the last of them.

    Returns all columns of ``docs`` with the text replaced by what is left, and
    ``n_lines`` and ``n_dropped`` (lines before, and lines dropped) in a struct
    column ``line_dedup``.
    """
    long_keys = F.filter(F.transform(lines(F.col(text_col)), line_key), lambda k: F.char_length(k) >= min_length)
    held = (docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(long_keys)).alias("key"))
            .select("id", *_hashes(F.col("key"))))
    frequent = (held.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
                .where(F.col("n") >= min_docs).select("h1", "h2", "keeper"))
    dropped = (held.join(frequent, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id").agg(F.collect_set("h1").alias("gone")).select(F.struct("id", "gone").alias("_dropped")))

    row = docs.select(F.struct("*").alias("_row"))
    joined = row.join(dropped, F.col(f"_row.{id_col}").eqNullSafe(F.col("_dropped.id")), "left")
    all_lines = lines(F.col(f"_row.{text_col}"))
    gone = F.col("_dropped.gone")
    stays = F.filter(all_lines, lambda x: (F.char_length(line_key(x)) < min_length)
                     | ~F.array_contains(gone, F.xxhash64(line_key(x))))
    kept = F.when(gone.isNull(), all_lines).otherwise(stays)
    counted = joined.select("_row", kept.alias("_kept"), F.size(all_lines).cast("long").alias("_n"))
    return counted.select(
        *[(F.array_join("_kept", "\n") if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns],
        F.struct(F.col("_n").alias("n_lines"), (F.col("_n") - F.size("_kept")).alias("n_dropped")).alias("line_dedup"))
