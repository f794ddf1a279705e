"""The corpus operators applied to a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder, reads whole tables and
returns one row per document (or per match) with digests of what the operator
made, so results can be compared between runs without keeping the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustscore.llm import bpe, collocations, decontaminate, kneser_ney, language, line_dedup, nearest, ngram_join, pii, repeats, token_files, whitening
from trustscore.sources.sinks import work_path
from trustscore.sources.tables import read_table


def word_tokenizer() -> str:
    """The tokenizer file of the jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8 (null: empty)."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because other documents hold them too, and a digest of the rest."""
    docs = line_dedup.dedup_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "line_dedup.n_lines", F.col("line_dedup.n_dropped").cast("long").alias("n_dropped"),
                       sha256(F.col("text")).alias("kept_sha256"))


def tokens_in_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to binary record files and read them back: place, count and checksum."""
    store = work_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, source_dir, "documents"), store, word_tokenizer(), end_id=1)
    stored = token_files.read_tokens(token_files.read_index(spark, store), store)
    return stored.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again: count and digests of both."""
    docs = read_table(spark, source_dir, "documents")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), word_tokenizer()).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), word_tokenizer()).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       sha256(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85 % common four-word shingles."""
    return ngram_join.link(read_table(spark, source_dir, "documents"), n=4, percent=85).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with words replaced: one row per document and item."""
    leaks = decontaminate.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and all spans."""
    found = read_table(spark, source_dir, "documents").select("doc_id", pii.spans(F.col("text")).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *map(count, pii.BASE_KINDS), sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    dictionaries = language.fit_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language.identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of six sevenths of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = kneser_ney.train(docs.where(~held_out), work_path(spark, "language-model"))
    found = docs.select("doc_id", held_out.alias("held_out"), kneser_ney.score(F.col("text"), model).alias("s"))
    return found.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.total[kneser_ney.WORDS]).cast("long").alias("train_tokens"),
                        "s.base_score", "s.score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every twentieth vector among all vectors."""
    return nearest.search(read_table(spark, source_dir, "embeddings"), F.col("id") % 20 == 0)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before: sizes and a digest."""
    cleaned = repeats.remove_repeats(read_table(spark, source_dir, "documents"), work_path(spark, "repeats"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding in the 16 directions of largest variance, scaled to variance one."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    at = F.posexplode("whitened").alias("at", "whitened")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitening.whiten(vectors, model).select("row.vec_id", "deviation", at).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def frequent_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of each language."""
    return collocations.mine(read_table(spark, source_dir, "documents"), work_path(spark, "phrases"))
