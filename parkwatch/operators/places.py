"""Location analytics: normalised places, streets, per-code hot spots and
entity resolution of spellings.

Rows are first aggregated by the raw location text, so the Python key
function only sees distinct spellings, never every message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.dates import message_date, valid_date_group
from parkwatch.functions.locations import house_number_of, location_key, street_of
from parkwatch.functions.messages import is_alert
from parkwatch.operators.graph import connected_components
from parkwatch.operators.ranking import top_k_per_group


def located_violations(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())


def keyed_spellings(messages: DataFrame) -> DataFrame:
    """``location, location_key, violations`` per distinct raw spelling."""
    per_spelling = located_violations(messages).groupBy("location").agg(F.count(F.lit(1)).alias("violations"))
    return per_spelling.withColumn("location_key", location_key("location"))


def normalized_location_counts(messages: DataFrame) -> DataFrame:
    """``location_key, violations, spellings``."""
    return keyed_spellings(messages).groupBy("location_key").agg(
        F.sum("violations").alias("violations"), F.count(F.lit(1)).alias("spellings"))


def street_counts(messages: DataFrame) -> DataFrame:
    """``street, violations, locations``: keys without their house number."""
    keys = normalized_location_counts(messages)
    return keys.groupBy(street_of("location_key").alias("street")).agg(
        F.sum("violations").alias("violations"), F.count(F.lit(1)).alias("locations"))


def top_locations_per_code(messages: DataFrame, k: int = 3) -> DataFrame:
    """``violationCode, rank, location, violations``: each code's ``k`` top places."""
    counts = located_violations(messages).groupBy("violationCode", "location").agg(
        F.count(F.lit(1)).alias("violations"))
    ranked = top_k_per_group(counts, ["violationCode"], [F.col("violations").desc(), F.col("location").asc()],
                             k, spread_by=["location"])
    return ranked.select("violationCode", "rank", "location", "violations")


def drone_ticket_overlap(messages: DataFrame) -> DataFrame:
    """``location_key, date, drone_reports, tickets`` where both feeds reported."""
    drone = F.col("droneID").isNotNull()
    per_spelling = (located_violations(messages).groupBy("location", message_date().alias("date"))
                    .agg(F.count(F.when(drone, 1)).alias("drone_reports"), F.count(F.when(~drone, 1)).alias("tickets"))
                    .where(valid_date_group("date", "tickets")))
    keys = per_spelling.select("location").distinct().withColumn("location_key", location_key("location"))
    per_key = per_spelling.join(keys, "location").groupBy("location_key", "date").agg(
        F.sum("drone_reports").alias("drone_reports"), F.sum("tickets").alias("tickets"))
    return per_key.where((F.col("drone_reports") > 0) & (F.col("tickets") > 0))


def location_clusters(messages: DataFrame) -> DataFrame:
    """``location_key, cluster, spellings``: keys linked by one-character edits.

    Two keys link when their house numbers are equal and the rests differ by
    at most one insertion, deletion or substitution. Candidates come from
    single-deletion variants, which find every such pair exactly:

    * same length, one substitution at position i: both keys give the same
      variant when position i is deleted, so keys sharing (house, variant, i)
      are pairwise linked. Each such block is joined as a star on its
      smallest key, never as all pairs.
    * lengths differing by one: deleting one character of the longer rest
      gives the shorter rest itself, found by an equi-join with the keys.
    """
    keys = (messages.where(F.col("location").isNotNull()).select("location").distinct()
            .select(location_key("location").alias("location_key")).distinct())
    parts = keys.select("location_key", house_number_of("location_key").alias("house"))
    parts = parts.withColumn("rest", F.expr("substring(location_key, length(house) + 1)"))
    variants = (parts.where(F.length("rest") > 0)
                .withColumn("pos", F.explode(F.sequence(F.lit(1), F.length("rest"))))
                .select("location_key", "house", "pos",
                        F.expr("concat(substring(rest, 1, pos - 1), substring(rest, pos + 1))").alias("variant")))
    # Substitutions: star edges from each block's smallest key.
    blocks = variants.groupBy("house", "pos", "variant").agg(
        F.min("location_key").alias("hub"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    star = (variants.join(blocks, ["house", "pos", "variant"])
            .where(F.col("location_key") != F.col("hub"))
            .select(F.col("location_key").alias("src"), F.col("hub").alias("dst")))
    # Insertions and deletions: a deletion variant that is itself a key's rest.
    shorter = parts.select(F.col("location_key").alias("dst"), "house", F.col("rest").alias("variant"))
    indel = variants.join(shorter, ["house", "variant"]).select(F.col("location_key").alias("src"), "dst")
    edges = star.unionByName(indel)
    components = connected_components(edges, nodes=keys.select(F.col("location_key").alias("node")))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("spellings"))
    return components.join(sizes, "component").select(
        F.col("node").alias("location_key"), F.col("component").alias("cluster"), "spellings")


def place_history(messages: DataFrame) -> DataFrame:
    """``location_key, violations, alerts, usual_code`` per place, over all its messages with a code.

    ``usual_code`` is the most frequent code, the first in code-point order if several are.
    """
    alert = F.col("droneID").isNotNull() & is_alert()
    codes = (located_violations(messages).groupBy("location", "violationCode")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(alert, 1)).alias("alerts"))
             .groupBy(location_key("location").alias("location_key"), "violationCode").agg(F.sum("n").alias("n"), F.sum("alerts").alias("alerts")))
    return codes.groupBy("location_key").agg(F.sum("n").alias("violations"), F.sum("alerts").alias("alerts"),
                                             F.min(F.struct(-F.col("n"), "violationCode"))["violationCode"].alias("usual_code"))


def alert_ticket_followup(messages: DataFrame) -> DataFrame:
    """``location_key, alert_date, alerts, ticket_date, days, tickets``: the next day with a ticket at each place with alerts.

    Alerts and tickets are counted per place and day first. Going back through a place's days, the last ticket day
    passed is the next one, so that no alert is joined with all tickets of its place.
    """
    ticket = F.col("droneID").isNull()
    days = (messages.where(F.col("location").isNotNull() & (ticket | is_alert()))
            .groupBy("location", message_date().alias("date")).agg(F.count(F.when(ticket, 1)).alias("tickets"), F.count(F.when(~ticket, 1)).alias("alerts"))
            .where(valid_date_group("date", "tickets"))
            .groupBy(location_key("location").alias("location_key"), "date").agg(F.sum("tickets").alias("tickets"), F.sum("alerts").alias("alerts")))
    back = Window.partitionBy("location_key").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(F.col("tickets") > 0, F.struct("date", "tickets")), ignorenulls=True).over(back)
    return (days.withColumn("_next", following).where(F.col("alerts") > 0)
            .select("location_key", F.col("date").alias("alert_date"), "alerts", F.col("_next.date").alias("ticket_date"),
                    F.date_diff("_next.date", "date").alias("days"), F.coalesce("_next.tickets", F.lit(0)).alias("tickets")))
