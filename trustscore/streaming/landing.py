"""Monitors over a landing folder, run as Structured Streaming queries.

Files arriving in the landing folder are read as a stream, a few files per
micro-batch. State lives in the query's checkpoint, and results are written
with ``foreachBatch`` under the batch id, so a batch re-run after a restart
replaces its own output instead of adding to it.

* ``null_monitor``: running per-day counts of rows and missing values. The
  state is one row per day, so the complete result is rewritten per batch.
* ``stale_alerts``: per arrival day, payments that landed long after their transaction date. A day's alert
  is written with the batch that raises or changes it. The state is one row per alerted day.
* ``replay_filter``: each transaction once, with how many times it arrived.
  The clean table grows by each transaction's first arrival. State holds ids
  and counts only and is never expired, so a replay is caught however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.functions import col_ref, is_blank, parse_iso_date
from trustscore.sources.sinks import latest_version, read_stored


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1, schema: T.StructType | None = None) -> DataFrame:
    """The landing folder as a stream of rows, oldest files first. Without ``schema``, the files that have landed tell it."""
    schema = schema or spark.read.parquet(landing_dir).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing_dir))


def daily_missing_counts(rows: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows without payer, without transaction date, without a usable amount."""
    amount = F.col("amount")
    return rows.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("payer_id").isNull()).alias("null_payer"),
        F.count_if(F.col("transaction_date").isNull() | is_blank(F.col("transaction_date"))).alias("missing_date"),
        F.count_if(amount.isNull() | F.isnan(amount)).alias("nan_or_null_amount"),
    )


def _versioned_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/v={batch_id + 1:08d}")
    return write


def null_monitor(spark: SparkSession, landing_dir: str, checkpoint: str, out_dir: str,
                 files_per_batch: int = 1, schema: T.StructType | None = None) -> DataFrame:
    """Run the daily missing-value monitor over everything landed so far; return the current counts.

    Every row counts however late it arrives: there is no watermark, and the
    state (one row per day) stays small. A restart resumes from the checkpoint.
    """
    counts = daily_missing_counts(landing_stream(spark, landing_dir, files_per_batch, schema))
    q = (counts.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    _, current = latest_version(spark, out_dir)
    if current is None:
        return spark.createDataFrame([], "received_day date, rows long, null_payer long, missing_date long, "
                                         "nan_or_null_amount long")
    return current.select("received_day", "rows", "null_payer", "missing_date", "nan_or_null_amount")


ALERTS = "received_day date, stale_rows long, max_lag_days int, oldest_txn_day date"


def stale_alerts(spark: SparkSession, landing_dir: str, checkpoint: str, out_dir: str, files_per_batch: int = 1,
                 schema: T.StructType | None = None, days: int = 30) -> DataFrame:
    """Raise alerts for payments that landed more than ``days`` days after their transaction date; return the current ones.

    ``out_dir`` gets one folder per batch with the alerts it raised or changed, so a day is alerted as soon as its first stale
    payment lands. Rows without a valid transaction date are not stale. Every row counts, however late it arrives.
    """
    received, txn_day = F.to_date("received_at"), parse_iso_date(F.col("transaction_date"))
    late = landing_stream(spark, landing_dir, files_per_batch, schema).select(
        received.alias("received_day"), txn_day.alias("txn_day"), F.date_diff(received, txn_day).alias("lag_days")).where(F.col("lag_days") > days)
    alerts = late.groupBy("received_day").agg(
        F.count("*").alias("stale_rows"), F.max("lag_days").alias("max_lag_days"), F.min("txn_day").alias("oldest_txn_day"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id:08d}")

    query = (alerts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_alerts(spark, out_dir)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest state of each day's alert. Can be read while the stream runs."""
    raised = read_stored(spark, out_dir, f"{ALERTS}, batch string")
    newest = raised.groupBy("received_day").agg(F.max_by(F.struct("stale_rows", "max_lag_days", "oldest_txn_day"), "batch").alias("alert"))
    return newest.select("received_day", "alert.*")


def _count_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where("copies > 1").write.mode("overwrite").parquet(f"{out_dir}/replays/batch={batch_id:08d}")
    return write


def replay_filter(spark: SparkSession, landing_dir: str, checkpoint: str, out_dir: str,
                  files_per_batch: int = 1, schema: T.StructType | None = None) -> DataFrame:
    """Deduplicate the landing stream by transaction id; return the clean table with arrival counts.

    ``<out_dir>/clean`` gets each transaction in the batch in which it first arrives; rows without a
    transaction id all pass. ``<out_dir>/replays`` gets the new count of each transaction that arrived
    again. Replays are taken to be equal: of rows that share an id in one batch, any one is kept.
    """
    out_dir = out_dir.rstrip("/")
    stream = landing_stream(spark, landing_dir, files_per_batch, schema)
    keyed = stream.where("transaction_id is not null")
    clean = keyed.dropDuplicates(["transaction_id"]).union(stream.where("transaction_id is null"))
    rows = (clean.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/clean")
            .option("checkpointLocation", f"{checkpoint}/clean").trigger(availableNow=True).start())
    counts = (keyed.groupBy("transaction_id").agg(F.count("*").alias("copies"))
              .writeStream.outputMode("update").foreachBatch(_count_writer(out_dir))
              .option("checkpointLocation", f"{checkpoint}/replays").trigger(availableNow=True).start())
    rows.awaitTermination()
    counts.awaitTermination()
    return clean_table(spark, out_dir, stream.schema)


def clean_table(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The clean table with ``copies``, how many times each row's transaction arrived (1 without an id)."""
    replays = (read_stored(spark, f"{out_dir}/replays", "transaction_id string, copies long")
               .groupBy("transaction_id").agg(F.max("copies").alias("copies")))
    clean = read_stored(spark, f"{out_dir}/clean", schema)
    return (clean.join(replays, "transaction_id", "left")
            .select(*[col_ref(c) for c in schema.names], F.coalesce("copies", F.lit(1)).alias("copies")))
