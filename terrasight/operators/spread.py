"""Deals rows to as many tasks as their number needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def spread(df: DataFrame, *keys: Column | str, rows_a_task: int) -> DataFrame:
    """`df` with rows of equal `keys` in one partition, and about `rows_a_task` rows
    in each. So a task that sorts, groups or parses them takes no longer and no more
    memory if the table grows. The rows are counted first, which for a whole Parquet
    table reads only its footers."""
    return df.repartition(df.count() // rows_a_task + 1, *keys)
