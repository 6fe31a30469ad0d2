"""Joins of a large table with a per-key dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor. A header
# position row is about 100 bytes, so this bound keeps a broadcast under
# roughly 20 MB.
BROADCAST_ROW_LIMIT = 200_000


def join_dimension(big: DataFrame, dim: DataFrame, on, how: str = "inner",
                   row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a dimension holding at most one row per key.

    The dimension is counted first. Within ``row_limit`` rows it is broadcast
    and ``big`` is not shuffled at all; beyond it the join is a shuffle join,
    where adaptive execution splits a key that holds a large share of ``big``.
    """
    rows = dim.limit(row_limit + 1).count()
    if rows <= row_limit:
        return big.join(F.broadcast(dim), on, how)
    return big.join(dim, on, how)
