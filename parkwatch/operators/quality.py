"""Data-quality views of the archive: date text classes and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.dates import message_date
from parkwatch.functions.messages import MESSAGE_FIELDS, all_fields_null


def date_text_quality(messages: DataFrame) -> DataFrame:
    """``feed, class, rows``: each feed's date texts as null, empty, padded, unpadded or invalid."""
    drone = F.col("droneID").isNotNull()
    # The typed date is projected once and then referenced; Catalyst keeps a
    # costly expression that is used several times in its own projection.
    rows = messages.where(~all_fields_null()).select(
        F.when(drone, "drone").otherwise("ticket").alias("feed"), "time", message_date().alias("_date"))
    time = F.col("time")
    padded = time.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    cls = (F.when(time.isNull(), "null").when(time == "", "empty")
           .when(F.col("_date").isNotNull() & padded, "padded")
           .when(F.col("_date").isNotNull(), "unpadded")
           .otherwise("invalid"))
    return rows.groupBy("feed", cls.alias("class")).agg(F.count(F.lit(1)).alias("rows"))


def repeated_report_groups(messages: DataFrame) -> DataFrame:
    """Groups of identical messages with two or more members, and their size.

    Nothing is removed from the archive; repeats may be real violations.
    """
    rows = messages.where(~all_fields_null())
    return (rows.groupBy(*MESSAGE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def archive_profile(messages: DataFrame) -> DataFrame:
    """One row per message field: nulls, empty and padded texts, distinct values, longest text and most frequent value.

    Every row becomes six of name and value, which are counted per distinct value and then per field, so
    that the archive is read once. Ties for ``top_value`` go to the first in code-point order.
    """
    cells = messages.select(F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in MESSAGE_FIELDS])))
    values = cells.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")

    def rows(where):
        return F.coalesce(F.sum(F.when(where, n)), F.lit(0))

    # A row without a count for each field, for an archive without rows.
    fields = messages.sparkSession.createDataFrame([(name, None, 0) for name in MESSAGE_FIELDS], "name string, value string, n long")
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("rarity"), "value")))
    return values.unionByName(fields).groupBy("name").agg(
        rows(value.isNull()).alias("nulls"), rows(value == "").alias("empty"), rows(value.startswith(" ") | value.endswith(" ")).alias("padded"),
        F.count("value").alias("distinct_values"), F.max(F.length("value")).alias("longest"),
        top["value"].alias("top_value"), F.coalesce(-top["rarity"], F.lit(0)).alias("top_count"))
