"""Top-n per group.

`Window` + `row_number() <= n` is the declarative form. For n up to
`spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default) Catalyst adds
a `WindowGroupLimit` on both sides of the shuffle, so each map task ships at
most n rows per group and a hot group cannot swamp one reducer. Above the
threshold, `top_n_per_group` does the same by hand: it ranks within salted
sub-groups first, keeps n per sub-group, then ranks the survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasight.operators.spread import spread

_SALT_BUCKETS = 64
#: Parts of a group that are ranked apart, and rows that a task ranks: about 100 MB.
_PARTS = 16
_ROWS_A_TASK = 200_000


def _limit_threshold(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    return int(conf)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    salt: Column | None = None,
) -> DataFrame:
    """Rows ranked 1..n within each group of `keys` by `order` (ties must be
    broken by `order` itself for a deterministic result); adds `rank_col`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    if n <= _limit_threshold(df):
        return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)
    bucket = salt if salt is not None else F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
    local = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    survivors = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local", F.row_number().over(local))
        .where(F.col("__local") <= n)
        .drop("__bucket", "__local")
    )
    return survivors.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group of `keys` under `order`.

    Groups are dealt to tasks in parts, by a hash of their rows, so that no task
    sorts more than its share of the table, not even for a crowded group. The first
    rows of the parts are then ranked against each other.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(_PARTS)).alias("__part")
    dealt = spread(df.select("*", part), *keys, "__part", rows_a_task=_ROWS_A_TASK)
    firsts = top_n_per_group(dealt, [*keys, "__part"], order, 1, rank_col="__rn").drop("__rn", "__part")
    return top_n_per_group(firsts, keys, order, 1, rank_col="__rn").drop("__rn")
