"""Opening a source: a folder of Parquet tables, one file or folder per table.

A source is opened into a ``dict[str, DataFrame]``. The inventory and schema
description are DataFrames too, so they can be stored next to the profiles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.functions import is_numeric_type, is_temporal_type


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a Parquet source folder. A missing table raises."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def list_folder_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Names of the Parquet tables of a folder: every ``<name>.parquet`` file or folder, sorted."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


def open_folder(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every Parquet table of a folder, by name."""
    return read_tables(spark, source_dir, list_folder_tables(spark, source_dir))


def open_catalog(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """Every table and view of a catalog database (the current one by default), by name."""
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    out = {}
    for t in tables:
        qualified = t.name if t.isTemporary or not t.database else f"{t.database}.{t.name}"
        out[t.name] = spark.table(qualified)
    return out


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: lower-case name, row count and number of top-level columns.

    Each table contributes one global count; an empty table still appears with 0.
    """
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        out = part if out is None else out.unionByName(part)
    return out


SCHEMA_DESCRIPTION = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("nullable", T.BooleanType(), False),
    T.StructField("is_numeric", T.BooleanType(), False),
    T.StructField("is_text", T.BooleanType(), False),
    T.StructField("is_temporal", T.BooleanType(), False),
])


def describe_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of each table: position, name, type name and nullability, from the schemas."""
    rows = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString(), bool(f.nullable),
                         is_numeric_type(f.dataType), isinstance(f.dataType, T.StringType),
                         is_temporal_type(f.dataType)))
    return spark.createDataFrame(rows, SCHEMA_DESCRIPTION)
