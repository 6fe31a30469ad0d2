"""Approximate and sampled views of the archive for fast dashboards.

Distinct counts use HyperLogLog++ sketches, quantiles Greenwald-Khanna
summaries; both merge partial sketches across tasks, so no group is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import DAY_FIRST, parse_date, valid_date_group
from parkwatch.operators.joins import join_dimension

# Relative standard error of the distinct-count sketches. At 1% a 2% error
# is two standard errors away, and small counts are near exact.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_locations_per_code(messages: DataFrame) -> DataFrame:
    """``violationCode, locations``: estimated distinct location texts per code."""
    rows = messages.where(F.col("violationCode").isNotNull() & F.col("location").isNotNull())
    return rows.groupBy("violationCode").agg(
        F.approx_count_distinct("location", DISTINCT_RSD).alias("locations"))


def approx_distinct_drones_per_day(messages: DataFrame) -> DataFrame:
    """``date, drones``: estimated distinct drones per day-first violation date."""
    rows = messages.where(F.col("droneID").isNotNull())
    per_day = rows.groupBy(parse_date("time", DAY_FIRST).alias("date")).agg(
        F.approx_count_distinct("droneID", DISTINCT_RSD).alias("drones"))
    return per_day.where(valid_date_group("date", "drones"))


def location_count_quantiles(messages: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``q, value``: approximate quantiles of violations per location."""
    per_location = (messages.where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())
                    .groupBy("location").agg(F.count(F.lit(1)).alias("n")))
    summary = per_location.agg(
        F.percentile_approx("n", list(qs), QUANTILE_ACCURACY).alias("values"))
    return summary.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).cast("double").alias("q"),
        F.col("value").cast("long").alias("value"))


def heavy_hitter_locations(messages: DataFrame, share: float = 0.001) -> DataFrame:
    """``location, violations`` for locations holding at least ``share`` of all.

    The counts are exact: a partial aggregation per task and one shuffle. The
    threshold is a scalar subquery summing the same aggregated counts, whose
    exchange Spark reuses, so the archive is read in one pass.
    """
    rows = messages.where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())
    counts = rows.groupBy("location").agg(F.count(F.lit(1)).alias("violations"))
    total = counts.select(F.sum("violations")).scalar()
    return counts.where(F.col("violations") >= F.lit(share) * total)


def code_share(messages: DataFrame) -> DataFrame:
    """``violationCode, violations, share, rank, cumulative_share``.

    The per-code table is small (one row per code), so the ranking window
    over it runs in one task after the distributed aggregation.
    """
    counts = messages.where(F.col("violationCode").isNotNull()).groupBy("violationCode").agg(
        F.count(F.lit(1)).alias("violations"))
    order = Window.orderBy(F.col("violations").desc(), F.col("violationCode").asc())
    total = F.sum("violations").over(Window.partitionBy())
    ranked = (counts.withColumn("share", F.col("violations") / total)
              .withColumn("rank", F.row_number().over(order)))
    return ranked.withColumn("cumulative_share",
                             F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def stratified_sample_per_code(messages: DataFrame, per_code: int = 100, seed: int = 17) -> DataFrame:
    """Rows kept independently with probability ``min(1, per_code / n_c)``.

    ``n_c`` comes from a per-code count joined back by broadcast when the code
    table is small; every row draws its own random number, so repeated rows
    are sampled independently. The numbers are drawn before the join, so the
    seed makes a run over the same input layout repeatable however it joins.
    """
    rows = messages.where(F.col("violationCode").isNotNull()).withColumn("_draw", F.rand(seed))
    sizes = messages.groupBy("violationCode").agg(F.count(F.lit(1)).alias("_n"))
    joined = join_dimension(rows, sizes, on="violationCode")
    keep = F.col("_draw") < F.least(F.lit(1.0), F.lit(float(per_code)) / F.col("_n"))
    return joined.where(keep).select(*messages.columns)
