"""Top-k within groups, computed in two stages so no group lands in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets a group's rows are spread over in the first stage.
DEFAULT_SPREAD = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    spread_by: list[str], spread: int = DEFAULT_SPREAD,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based rank.

    Stage one ranks within (group, bucket), the bucket a hash of
    ``spread_by``, and keeps ``k`` rows per bucket; stage two ranks the at most
    ``k * spread`` survivors of each group. The answer is exact, and a group
    holding most of the rows is sorted by many tasks instead of one.
    """
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(spread))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
