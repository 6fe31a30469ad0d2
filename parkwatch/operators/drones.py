"""Per-drone summaries over archived messages.

Drone rows are those with a non-null ``droneID``; their dates are day-first.
Repeated rows count, as they may be separate real violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import DAY_FIRST, parse_date, valid_date_group
from parkwatch.functions.locations import location_key
from parkwatch.functions.messages import is_alert
from parkwatch.operators.graph import connected_components


def drone_rows(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("droneID").isNotNull())


def activity_summary(messages: DataFrame) -> DataFrame:
    """Reports, alerts, distinct locations, rows without image and date range per drone."""
    date = parse_date("time", DAY_FIRST)
    no_image = ((F.col("imageID") == "") | F.col("imageID").isNull()
                | (F.col("image") == "null") | F.col("image").isNull())
    return drone_rows(messages).groupBy("droneID").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(is_alert(), 1)).alias("alerts"),
        F.countDistinct("location").alias("locations"),
        F.count(F.when(no_image, 1)).alias("without_image"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def image_label_quality(messages: DataFrame) -> DataFrame:
    """Rows with an image, without one, and with inconsistent image fields per drone."""
    no_image = (F.col("imageID") == "") & (F.col("image") == "null")
    with_image = (F.col("imageID").rlike(r"^[0-9]+\z") & (F.col("image") != "") & (F.col("image") != "null"))
    cls = F.when(no_image, "no_image").when(with_image, "with_image").otherwise("inconsistent")
    rows = drone_rows(messages).withColumn("_cls", F.coalesce(cls, F.lit("inconsistent")))
    return rows.groupBy("droneID").agg(
        F.count(F.when(F.col("_cls") == "with_image", 1)).alias("with_image"),
        F.count(F.when(F.col("_cls") == "no_image", 1)).alias("no_image"),
        F.count(F.when(F.col("_cls") == "inconsistent", 1)).alias("inconsistent"),
        F.count(F.when((F.col("_cls") == "no_image") & is_alert(), 1)).alias("alerts_without_image"),
    )


def alert_hotspots(messages: DataFrame, k: int = 10) -> DataFrame:
    """``rank, location, alerts, drones``: the ``k`` locations with most drone alerts."""
    alerts = drone_rows(messages).where(is_alert() & F.col("location").isNotNull())
    counts = alerts.groupBy("location").agg(F.count(F.lit(1)).alias("alerts"),
                                            F.countDistinct("droneID").alias("drones"))
    order = [F.col("alerts").desc(), F.col("location").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "location", "alerts", "drones")


def alert_streaks(messages: DataFrame) -> DataFrame:
    """Longest run of consecutive alert days per drone, its first day and alert days.

    Alert days are made distinct first, then each run is found as the days
    whose date minus their rank is constant (gaps and islands).
    """
    days = (drone_rows(messages).where(is_alert())
            .groupBy("droneID", parse_date("time", DAY_FIRST).alias("day")).agg(F.count(F.lit(1)).alias("_n"))
            .where(valid_date_group("day", "_n")).drop("_n"))
    ordered = Window.partitionBy("droneID").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(ordered).cast("int")))
    runs = islands.groupBy("droneID", "_island").agg(F.count(F.lit(1)).alias("length"),
                                                     F.min("day").alias("start"))
    per_drone = runs.groupBy("droneID").agg(
        F.max_by(F.struct(F.col("length"), F.col("start")),
                 F.struct(F.col("length"), F.date_diff(F.lit("9999-12-31").cast("date"), "start"))).alias("_best"),
        F.sum("length").alias("alert_days"))
    return per_drone.select("droneID", F.col("_best.length").cast("int").alias("longest_streak"),
                            F.col("_best.start").alias("streak_start"), F.col("alert_days").cast("long"))


def drone_location_groups(messages: DataFrame) -> DataFrame:
    """``droneID, group, drones, locations``: components of the drone-location graph.

    Drones and normalised locations are the two node kinds; node ids carry a
    kind prefix so a drone and a location never collide. ``group`` is the
    smallest droneID in the component.
    """
    pairs = (drone_rows(messages).where(F.col("location").isNotNull())
             .select("droneID", "location").distinct())
    keys = pairs.select("location").distinct().withColumn("location_key", location_key("location"))
    edges = (pairs.join(keys, "location").select("droneID", "location_key").distinct()
             .select(F.concat(F.lit("d:"), "droneID").alias("src"), F.concat(F.lit("l:"), "location_key").alias("dst")))
    components = connected_components(edges)
    # The smallest node of a component is a drone, because "d:" sorts before "l:".
    tagged = components.withColumn("_kind", F.substring("node", 1, 2)).withColumn("_id", F.expr("substring(node, 3)"))
    sizes = tagged.groupBy("component").agg(
        F.count(F.when(F.col("_kind") == "d:", 1)).alias("drones"),
        F.count(F.when(F.col("_kind") == "l:", 1)).alias("locations"))
    drones = tagged.where(F.col("_kind") == "d:").select(F.col("_id").alias("droneID"), "component")
    return drones.join(sizes, "component").select(
        "droneID", F.expr("substring(component, 3)").alias("group"), "drones", "locations")
