"""Sets of hashes as bitmaps of a fixed size, small enough to send to every task.

A bitmap may also claim hashes that were never put in, more so the fuller it is;
callers use it where that costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def position(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(1 << BITS))


def bitmap_of(ids: DataFrame) -> np.ndarray:
    """The bytes of the bitmap of the only column of ``ids``: 8 MB, however long the column."""
    place = position(ids[ids.columns[0]])
    words = (ids.select(F.shiftright(place, 5).alias("word"), F.expr("1L").alias("one"), F.pmod(place, F.lit(32)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toPandas())
    out = np.zeros(1 << (BITS - 5), dtype="<u4")
    out[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).astype("<u4")
    return out.view(np.uint8)


def holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


def may_hold(df: DataFrame, bitmap: np.ndarray, value: str) -> DataFrame:
    """The rows of ``df`` whose ``value`` the bitmap claims; other columns stay in the JVM."""
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def claimed(places: pd.Series) -> pd.Series:
        return pd.Series(holds(shared.value, places.to_numpy(dtype=np.int64)))

    return df.where(claimed(position(F.col(value))))
