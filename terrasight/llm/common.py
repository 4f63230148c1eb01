"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight.sources.storage import checkpoint_dir
from terrasight.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A corpus table of `data_dir`, with the schema its files declare."""
    return spark.read.parquet(table_path(data_dir, table))


def saved(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, so that later steps
    read it from there instead of computing it again, also after an executor
    is lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once. Inside a lambda the optimizer
    may paste the whole expression wherever its name stands; a lambda variable
    is never pasted."""
    return F.transform(F.array(value), body)[0]
