"""Writers: CSV export, the report store, versioned small tables, and work folders.

Folders for intermediate and stored results are taken from the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never from a local
temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.functions import col_ref

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/trustscore/{name}-{uuid.uuid4().hex[:12]}"


def csv_options() -> dict[str, str]:
    """Options that make a headed CSV read back to the same rows.

    Spaces are kept, null is written as an empty cell and an empty string as "",
    timestamps keep their microseconds and every quote is escaped by doubling.
    """
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "dateFormat": CSV_DATE_FORMAT,
        "multiLine": "true",
        "nanValue": "NaN",
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
    }


def export_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as a headed CSV folder. An existing target is an error unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").options(**csv_options()).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the original schema.

    The reader marks quoted empty cells with a token made for this call, which tells
    them from nulls; it then becomes an empty string again.
    """
    empty = uuid.uuid4().hex
    rows = spark.read.schema(schema).options(**csv_options() | {"emptyValue": empty}).csv(path)
    return rows.select(*[F.when(col_ref(f.name) == empty, F.lit("")).otherwise(col_ref(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else col_ref(f.name) for f in schema.fields])


def save_check_rows(checks: DataFrame, store: str) -> None:
    """Add check rows to the report store as one batch: a folder partitioned by profiled table.

    A batch counts once its ``_SUCCESS`` marker exists, so an interrupted write is never
    read, and a run that is written again is taken from its newest batch. Writers never touch each
    other's batches, and the number of folders follows the number of writes, not of runs.
    """
    checks.write.partitionBy("table_name").parquet(f"{store.rstrip('/')}/batch={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def read_check_rows(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The report store with its own column order and types: each run as it was last written."""
    batches = complete_folders(spark, store, "batch=")
    if not batches:
        return spark.createDataFrame([], schema)
    full = T.StructType([*[f for f in schema.fields if f.name != "table_name"],
                         T.StructField("table_name", T.StringType()), T.StructField("batch", T.StringType())])
    rows = spark.read.schema(full).option("basePath", store).parquet(*[f"{store.rstrip('/')}/{b}" for b in batches])
    if len(batches) > 1:
        newest = rows.groupBy(F.col("table_name").alias("_table"), F.col("run_id").alias("_run")).agg(F.max("batch").alias("_batch"))
        rows = rows.join(newest, F.col("table_name").eqNullSafe(F.col("_table")) & F.col("run_id").eqNullSafe(F.col("_run"))
                         & (F.col("batch") == F.col("_batch")), "left_semi")
    return rows.select(*schema.fieldNames())


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders under ``root`` that start with ``prefix`` and whose write has finished, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.getPath().getName().startswith(prefix)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with its schema; no rows where nothing was written yet."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one complete version of a small table under ``root/v=<version>``."""
    path = f"{root.rstrip('/')}/v={version:08d}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The highest complete version of a versioned table, or (0, None) when there is none.

    A version counts only once its ``_SUCCESS`` marker exists, so a version
    whose write was interrupted is never read.
    """
    complete = complete_folders(spark, root, "v=")
    if not complete:
        return 0, None
    best = max(int(name[2:]) for name in complete)
    return best, spark.read.parquet(f"{root.rstrip('/')}/v={best:08d}")
