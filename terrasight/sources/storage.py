"""Where jobs write their tables, and the writers they use.

Output tables live under one root folder, taken from the session: the setting
`terrasight.output.dir` when present, else the session's warehouse folder. On a
cluster both name shared storage, so any executor can read what another wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("terrasight")

OUTPUT_DIR_CONF = "terrasight.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    When the session names none, one is created under the output root, so that
    lineage cuts and streaming progress always land on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = output_path(spark, "_checkpoints")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def overwrite_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace the table at `path` with `df` and return the table as written.

    A rerun replaces the whole table, so a stopped run never leaves a mix of old
    and new rows behind once it is run again. Reading the result back cuts the
    lineage for whatever consumes it.
    """
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_table(df: DataFrame, path: str, schema: T.StructType, not_null: tuple[str, ...] = ()) -> DataFrame:
    """Append rows to the table at `path` (created when absent) and return it;
    `not_null` columns are checked during the write."""
    typed = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    require_not_null(typed, list(not_null), path.rstrip("/").rsplit("/", 1)[-1]).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`, or an empty table of `schema` when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def replace_partition(
    df: DataFrame, path: str, partition_col: str, schema: T.StructType
) -> DataFrame:
    """Write `df` into the table at `path`, partitioned by `partition_col`,
    replacing only the partitions present in `df` and keeping all others.

    Uses dynamic partition overwrite, so the rewrite touches only the affected
    folders however large the rest of the table is. The table is read back with
    its declared schema so that partition values stay text.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return df.sparkSession.read.schema(schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
    """Create an empty typed table at `path` when none exists there."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """`df` with each listed column checked while it is written: Parquet keeps
    no NOT NULL constraint, so a NULL there fails the write instead."""
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{table}.{c} must not be NULL"))).otherwise(F.col(c))
        for c in columns
    }
    return df.select(*[checked[c].alias(c) if c in checked else F.col(c) for c in df.columns])
