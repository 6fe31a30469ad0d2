"""Violations as a fact table and a place table, loaded step by step.

Places have numbers of their own that later loads keep, so tools that join or store them stay right. Facts count the
violations of each feed, date, code and place. Both are tables of one set (:mod:`parkwatch.sources.table_sets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.functions.dates import feed_of, message_date
from parkwatch.functions.locations import location_key
from parkwatch.operators.joins import join_dimension
from parkwatch.sources.table_sets import TableSet, Tables

PLACES, FACTS = "places", "facts"
PLACE_SCHEMA = "place_id long, location_key string"
FACT_SCHEMA = "feed string, date date, violationCode string, place_id long, violations long"


def add_places(tables: TableSet, keys: DataFrame) -> None:
    """Give each new ``location_key`` of ``keys`` a number above all earlier ones; null is a place too."""
    while True:
        version, before = tables.current()
        known = tables.read(PLACES, PLACE_SCHEMA, version)
        old = known.select(F.col("location_key").alias("old_key"))
        new = keys.select("location_key").distinct().join(old, F.col("location_key").eqNullSafe(F.col("old_key")), "left_anti")
        if new.isEmpty():
            return
        last = known.agg(F.max("place_id")).first()[0] or 0
        folder = tables.write(PLACES, new.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias("place_id"), "location_key"))

        def add(now: Tables, seen=before.get(PLACES, []), folder=folder) -> Tables:
            if now.get(PLACES, []) != seen:  # another load added places: look again which are new
                return now
            return now | {PLACES: [*seen, folder]}

        tables.switch(add)


def load_violations(spark: SparkSession, messages: DataFrame, root: str, load: str) -> None:
    """Add the violations among ``messages`` to the tables below ``root`` as the load named ``load``.

    Messages without a code are no violations. A load whose name is known adds nothing; one that stopped halfway
    has left no facts and can be run again.
    """
    tables, mark = TableSet(spark, root), f"load {load}"
    if mark in tables.current()[1]:
        return
    violations = messages.where(F.col("violationCode").isNotNull())
    spellings = violations.select("location").distinct().withColumn("location_key", location_key("location")).checkpoint()
    add_places(tables, spellings)
    places = tables.read(PLACES, PLACE_SCHEMA).withColumnRenamed("location_key", "place_key")
    spelt = (spellings.join(places, F.col("location_key").eqNullSafe(F.col("place_key")))
             .select(F.col("location").alias("spelling"), "place_id"))
    counted = (violations.groupBy(feed_of().alias("feed"), message_date().alias("date"), "violationCode", "location")
               .agg(F.count(F.lit(1)).alias("violations")))
    facts = (join_dimension(counted, spelt, F.col("location").eqNullSafe(F.col("spelling")))
             .groupBy("feed", "date", "violationCode", "place_id").agg(F.sum("violations").alias("violations")))
    folder = tables.write(FACTS, facts)
    tables.switch(lambda now: now if mark in now else now | {FACTS: [*now.get(FACTS, []), folder], mark: [folder]})


def violations_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with its place's key. Loads that share a feed, date, code and place are added up."""
    tables = TableSet(spark, root)
    version, _ = tables.current()
    facts = (tables.read(FACTS, FACT_SCHEMA, version).groupBy("feed", "date", "violationCode", "place_id")
             .agg(F.sum("violations").alias("violations")))
    return (join_dimension(facts, tables.read(PLACES, PLACE_SCHEMA, version), "place_id")
            .select("feed", "date", "violationCode", "place_id", "location_key", "violations"))
