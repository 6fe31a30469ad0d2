"""Violations over real calendar days.

Every function here starts from archived messages, gives each one its typed
date (drones day-first, tickets month-first) and counts rows whose
``violationCode`` is not null. Daily series are aggregated before any
window, so windows run over one row per day, not per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import feed_of, message_date, valid_date_group
from parkwatch.operators.ranking import top_k_per_group


def with_typed_date(messages: DataFrame, name: str = "date") -> DataFrame:
    """The messages with their real calendar date added (null when invalid)."""
    return messages.withColumn(name, message_date())


def daily_by(messages: DataFrame, *keys) -> DataFrame:
    """``date, <keys>, violations`` for each valid date and key with a violation.

    The date is parsed once per row inside the aggregation; filtering on it
    before aggregating would make Catalyst parse it again in the filter.
    Rows with a null code add nothing, and groups of invalid dates or without
    violations are dropped after the aggregation, on one row per group.
    """
    counts = messages.groupBy(message_date().alias("date"), *keys).agg(
        F.count("violationCode").alias("violations"))
    return counts.where(valid_date_group("date", F.when(F.col("violations") > 0, F.col("violations"))))


def violations_per_typed_day(messages: DataFrame) -> DataFrame:
    """``date, violations, drone, ticket``; the null date is its own group."""
    dated = with_typed_date(messages)
    code = F.col("violationCode")
    drone = F.col("droneID").isNotNull()
    return dated.groupBy("date").agg(
        F.count(code).alias("violations"),
        F.count(F.when(drone, code)).alias("drone"),
        F.count(F.when(~drone, code)).alias("ticket"),
    )


def daily_counts(messages: DataFrame) -> DataFrame:
    """``date, violations`` for days that have at least one violation."""
    return daily_by(messages)


def top_typed_days(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest real days, ties by the earlier date."""
    order = [F.col("violations").desc(), F.col("date").asc()]
    best = daily_counts(messages).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "date", "violations")


def complete_days(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last date, with 0 for quiet days.

    The day spine is generated from the date range, so its size is bounded by
    the calendar span, not by the number of messages. The daily counts, one
    row per day, are checkpointed because both the range and the join read
    them; the archive is aggregated once.
    """
    daily = daily.checkpoint()
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return spine.join(daily, "date", "left").select(
        "date", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def daily_moving_average(messages: DataFrame, days: int = 7) -> DataFrame:
    """``date, violations, avg_7d`` over every day of the range."""
    series = complete_days(daily_counts(messages))
    trailing = Window.orderBy("date").rowsBetween(-(days - 1), 0)
    return series.withColumn("avg_7d", F.avg("violations").over(trailing))


def anomalous_days(messages: DataFrame, history: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose count exceeds the previous ``history`` days' mean + ``sigmas`` std.

    Only days with a full history inside the date range are judged; the
    standard deviation is the population one.
    """
    series = complete_days(daily_counts(messages))
    ordered = Window.orderBy("date")
    before = ordered.rowsBetween(-history, -1)
    judged = (series
              .withColumn("_n", F.row_number().over(ordered))
              .withColumn("mean_28d", F.avg("violations").over(before))
              .withColumn("std_28d", F.stddev_pop("violations").over(before)))
    return (judged.where((F.col("_n") > history)
                         & (F.col("violations") > F.col("mean_28d") + F.lit(sigmas) * F.col("std_28d")))
            .select("date", "violations", F.col("mean_28d").cast("double"), F.col("std_28d").cast("double")))


def day_over_day_code_change(messages: DataFrame) -> DataFrame:
    """``violationCode, date, violations, previous, change`` per code and day."""
    daily = daily_by(messages, "violationCode")
    by_code = Window.partitionBy("violationCode").orderBy("date")
    prev_date = F.lag("date").over(by_code)
    prev_count = F.lag("violations").over(by_code)
    out = daily.withColumn(
        "previous",
        F.when(prev_date == F.date_sub("date", 1), prev_count).otherwise(F.lit(0)).cast("long"))
    return out.select("violationCode", "date", "violations", "previous",
                      (F.col("violations") - F.col("previous")).alias("change"))


def monthly_code_rollup(messages: DataFrame) -> DataFrame:
    """``level, month, violationCode, violations`` with monthly and grand totals."""
    monthly = (daily_by(messages, "violationCode").groupBy(F.trunc("date", "month").alias("month"), "violationCode")
               .agg(F.sum("violations").alias("violations")))
    gid = F.grouping_id("month", "violationCode")
    rolled = monthly.rollup("month", "violationCode").agg(F.sum("violations").alias("violations"), gid.alias("_g"))
    level = F.when(F.col("_g") == 0, F.lit("code")).when(F.col("_g") == 1, F.lit("month")).otherwise(F.lit("total"))
    return rolled.select(level.alias("level"), "month", "violationCode", "violations")


def top_codes_per_month(messages: DataFrame, k: int = 3) -> DataFrame:
    """``month, rank, violationCode, violations``: each month's ``k`` top codes."""
    monthly = (daily_by(messages, "violationCode").groupBy(F.trunc("date", "month").alias("month"), "violationCode")
               .agg(F.sum("violations").alias("violations")))
    ranked = top_k_per_group(monthly, ["month"], [F.col("violations").desc(), F.col("violationCode").asc()],
                             k, spread_by=["violationCode"])
    return ranked.select("month", "rank", "violationCode", "violations")


def weekday_profile(messages: DataFrame) -> DataFrame:
    """``feed, weekday, violations, share`` with ISO weekdays, 1 Monday to 7 Sunday."""
    counts = (daily_by(messages, feed_of().alias("feed"))
              .groupBy("feed", (F.weekday("date") + 1).alias("weekday"))
              .agg(F.sum("violations").alias("violations")))
    total = F.sum("violations").over(Window.partitionBy("feed"))
    return counts.withColumn("share", F.col("violations") / total)


def cumulative_location_counts(messages: DataFrame) -> DataFrame:
    """``location, date, violations, cumulative``: running totals per location."""
    daily = daily_by(messages.where(F.col("location").isNotNull()), "location")
    running = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("location", "date", "violations", F.sum("violations").over(running).alias("cumulative"))


def new_locations_per_day(messages: DataFrame) -> DataFrame:
    """``date, new_locations``: locations whose first violation falls on that day."""
    firsts = (daily_by(messages.where(F.col("location").isNotNull()), "location")
              .groupBy("location").agg(F.min("date").alias("date")))
    return firsts.groupBy("date").agg(F.count(F.lit(1)).alias("new_locations"))
