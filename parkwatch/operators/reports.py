"""Violation counts by code, date text and location, and their top-k reports.

A group's count is the number of its rows whose ``violationCode`` is not
null: the empty code counts, an undecodable all-null row adds nothing, and a
null key forms its own group. Alerts count as violations. Keys are raw text,
never trimmed, case-folded or parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODE_COUNT = "number_of_violations"
DATE_COUNT = "violations_per_date"
LOCATION_COUNT = "violations_per_location"

# Report folder names and the group each one ranks.
REPORTS = {
    "top10Viol": ("violationCode", CODE_COUNT, 10),
    "violPerDate": ("time", DATE_COUNT, None),
    "topViolPerDate": ("time", DATE_COUNT, 10),
    "topViolPerLoc": ("location", LOCATION_COUNT, 5),
}


def count_by(messages: DataFrame, key: str, alias: str) -> DataFrame:
    """``key, alias``: non-null codes per raw key value."""
    return messages.groupBy(key).agg(F.count("violationCode").alias(alias))


def count_by_code(messages: DataFrame) -> DataFrame:
    return count_by(messages, "violationCode", CODE_COUNT)


def count_by_date(messages: DataFrame) -> DataFrame:
    return count_by(messages, "time", DATE_COUNT)


def count_by_location(messages: DataFrame) -> DataFrame:
    return count_by(messages, "location", LOCATION_COUNT)


def top_k(counts: DataFrame, key: str, count_col: str, k: int, with_rank: bool = True) -> DataFrame:
    """The ``k`` groups with the highest counts, ties by key ascending, null last.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps
    its best ``k`` rows and only those reach the final merge.
    """
    order = [F.col(count_col).desc(), F.col(key).asc_nulls_last()]
    best = counts.orderBy(*order).limit(k)
    if not with_rank:
        return best
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, count_col)


def grouped_counts(messages: DataFrame) -> DataFrame:
    """Counts per code, per date text and per location in one scan.

    Returns ``dim, key, count`` where ``dim`` names the grouped column. One
    grouping-sets aggregation reads the archive once instead of three times.
    """
    gid = F.grouping_id("violationCode", "time", "location")
    grouped = messages.groupingSets([["violationCode"], ["time"], ["location"]],
                                    "violationCode", "time", "location")
    return grouped.agg(F.count("violationCode").alias("count"), gid.alias("_gid")).select(
        F.when(F.col("_gid") == 3, F.lit("violationCode")).when(F.col("_gid") == 5, F.lit("time"))
         .otherwise(F.lit("location")).alias("dim"),
        F.when(F.col("_gid") == 3, F.col("violationCode")).when(F.col("_gid") == 5, F.col("time"))
         .otherwise(F.col("location")).alias("key"),
        "count")


def report_rows(counts: DataFrame) -> dict[str, DataFrame]:
    """The four reports, from :func:`grouped_counts`, as ``report -> DataFrame``.

    Persist ``counts`` when several reports are computed from it, so the
    archive is aggregated once.
    """
    out = {}
    for name, (key, count_col, k) in REPORTS.items():
        dim = counts.where(F.col("dim") == key).select(F.col("key").alias(key), F.col("count").alias(count_col))
        out[name] = dim if k is None else top_k(dim, key, count_col, k, with_rank=False)
    return out


def report_suite(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as ``report, key, count`` rows."""
    frames = [df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("key"),
                        F.col(df.columns[1]).cast("long").alias("count"))
              for name, df in reports.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
