"""A pipeline that turns raw documents into token ids for language-model training.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last one returns token ids:

1. ``language``: drop documents without letters and those whose language cannot be told.
2. ``repeated_lines``: drop lines that many documents share, and documents that consist of nothing else.
3. ``near_duplicates``: keep one document of each group of near copies, the one with the smallest id.
4. ``benchmark_leaks``: drop documents that contain items of the benchmark.
5. ``encode``: encode the texts.

``run`` applies them to the table ``documents``, writing every stage's result to the session's shared
checkpoint folder, so that a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustscore.llm import bpe, decontaminate, language, line_dedup, ngram_join
from trustscore.llm.jobs import word_tokenizer
from trustscore.sources.sinks import work_path
from trustscore.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is clear; in a corpus without any labelled language, all documents with letters."""
    dictionaries = language.fit_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = docs.select(F.struct("*").alias("row"), language.identify(F.col("text"), dictionaries).alias("found"))
    return row.where(~F.col("found.rejected")).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that other documents hold too; ``n_chars`` follows the text."""
    row = docs.select("doc_id", "text", F.struct("*").alias("row"))
    left = line_dedup.dedup_lines(row).where((F.col("line_dedup.n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.WHITE_SPACE)) != ""))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return left.select(*[(changed[c].cast(t) if c in changed else F.col(f"row.`{c}`")).alias(c) for c, t in docs.dtypes])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies. Of rows with equal ids the smallest one stays; rows without an id stay."""
    classes = ngram_join.link(docs)
    copies = classes.where("id <> component_id").select(F.struct("id").alias("copy")).distinct()
    left = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id") == F.col("copy.id"), "left_anti")
    own = left.where("row.doc_id is not null").groupBy("row.doc_id").agg(F.min("row").alias("row")).select("row.*")
    return own.union(left.where("row.doc_id is null").select("row.*"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, source_dir, "benchmark")).select(F.struct("id").alias("leak")).distinct()
    return docs.select(F.struct("*").alias("row")).join(leaks, F.col("row.doc_id").eqNullSafe(F.col("leak.id")), "left_anti").select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id`` and the token ids of each text."""
    return docs.select("doc_id", bpe.encode(F.col("text"), word_tokenizer()).alias("ids"))


STAGES = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("encode", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    store = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
