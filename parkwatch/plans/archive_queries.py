"""Queries over the unified message archive, each ``(spark, tables_dir)``.

``tables_dir`` holds the archive as ``message_archive.parquet``. Every query
reads the whole archive; nothing is sampled or capped except where a top-k
or a sample is the answer itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.functions.messages import is_alert
from parkwatch.operators import calendar, drones, models, places, quality, reports, sketches
from parkwatch.plans.catalog import archive
from parkwatch.sources.tables import preview as show_rows


def count_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per raw code text; the null code is a group counting 0."""
    return reports.count_by_code(archive(spark, tables_dir))


def count_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per raw date text, grouped as text exactly as the reports do."""
    return reports.count_by_date(archive(spark, tables_dir))


def count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per exact location text."""
    return reports.count_by_location(archive(spark, tables_dir))


def top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten codes with most violations, ranked, ties by code."""
    counts = reports.count_by_code(archive(spark, tables_dir))
    return reports.top_k(counts, "violationCode", reports.CODE_COUNT, 10)


def top_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten date texts with most violations, ranked."""
    counts = reports.count_by_date(archive(spark, tables_dir))
    return reports.top_k(counts, "time", reports.DATE_COUNT, 10)


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five location texts with most violations, ranked."""
    counts = reports.count_by_location(archive(spark, tables_dir))
    return reports.top_k(counts, "location", reports.LOCATION_COUNT, 5)


def code_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's share of all violations, its rank and the cumulative share."""
    return sketches.code_share(archive(spark, tables_dir))


def filter_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drone messages whose code is exactly the text ``00``; repeats stay."""
    rows = archive(spark, tables_dir)
    return rows.where(F.col("droneID").isNotNull() & is_alert())


def typed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its real calendar date (drones day-first, tickets month-first)."""
    return calendar.with_typed_date(archive(spark, tables_dir))


def violations_per_typed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per real calendar day (null date its own group), split into drone and ticket rows."""
    return calendar.violations_per_typed_day(archive(spark, tables_dir))


def top_typed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten real calendar days with the most violations, ties by the earlier date."""
    return calendar.top_typed_days(archive(spark, tables_dir))


def daily_counts_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations on every day of the date range with a trailing seven-day average."""
    return calendar.daily_moving_average(archive(spark, tables_dir))


def anomalous_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose violations exceed the previous 28 days' mean by three standard deviations."""
    return calendar.anomalous_days(archive(spark, tables_dir))


def day_over_day_code_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code and day: violations, the previous calendar day's and the change."""
    return calendar.day_over_day_code_change(archive(spark, tables_dir))


def monthly_code_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per month and code, with monthly subtotals and a grand total."""
    return calendar.monthly_code_rollup(archive(spark, tables_dir))


def top_codes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three codes with the most violations in each calendar month."""
    return calendar.top_codes_per_month(archive(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's share of violations on each ISO weekday."""
    return calendar.weekday_profile(archive(spark, tables_dir))


def cumulative_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of violations per exact location text, day by day."""
    return calendar.cumulative_location_counts(archive(spark, tables_dir))


def new_locations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many locations have their first violation on each day."""
    return calendar.new_locations_per_day(archive(spark, tables_dir))


def drone_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drone: reports, alerts, distinct locations, rows without image, date range."""
    return drones.activity_summary(archive(spark, tables_dir))


def drone_alert_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drone: the longest run of consecutive days with an alert and its start."""
    return drones.alert_streaks(archive(spark, tables_dir))


def image_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drone: reports with an image, without one, and with inconsistent image fields."""
    return drones.image_label_quality(archive(spark, tables_dir))


def alert_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the most drone alerts and how many drones raised them."""
    return drones.alert_hotspots(archive(spark, tables_dir))


def drone_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of drones linked through shared normalised locations."""
    return drones.drone_location_groups(archive(spark, tables_dir))


def normalized_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations and spellings per normalised location key."""
    return places.normalized_location_counts(archive(spark, tables_dir))


def street_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations and location keys per street (the key without its house number)."""
    return places.street_counts(archive(spark, tables_dir))


def top_locations_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three exact locations where each code is recorded most often."""
    return places.top_locations_per_code(archive(spark, tables_dir))


def drone_ticket_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised places and real days where both drones and ticket officers reported."""
    return places.drone_ticket_overlap(archive(spark, tables_dir))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of location keys linked by one-character edits with equal house numbers."""
    return places.location_clusters(archive(spark, tables_dir))


def date_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed and date-text class: null, empty, padded, unpadded or invalid."""
    return quality.date_text_quality(archive(spark, tables_dir))


def repeated_report_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical messages with two or more members; nothing is removed."""
    return quality.repeated_report_groups(archive(spark, tables_dir))


def approx_distinct_locations_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct location texts per code, from mergeable sketches."""
    return sketches.approx_distinct_locations_per_code(archive(spark, tables_dir))


def approx_distinct_drones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drones per day-first violation date."""
    return sketches.approx_distinct_drones_per_day(archive(spark, tables_dir))


def approx_location_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of violations per location."""
    return sketches.location_count_quantiles(archive(spark, tables_dir))


def heavy_hitter_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding at least 0.1% of all violations, with their exact counts."""
    return sketches.heavy_hitter_locations(archive(spark, tables_dir))


def stratified_sample_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded random sample of about one hundred messages per code."""
    return sketches.stratified_sample_per_code(archive(spark, tables_dir))


def alert_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert probability of later drone reports, from a model of earlier ones."""
    return models.alert_likelihood(archive(spark, tables_dir))


def code_from_location_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely violation code per normalised location and weekday."""
    return models.code_classifier(archive(spark, tables_dir))


def daily_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily violations per code, as seasonal weekday averages."""
    return models.daily_forecast(archive(spark, tables_dir))


def alert_ticket_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each place and day with drone alerts, the next day on which a ticket was written there."""
    return places.alert_ticket_followup(archive(spark, tables_dir))


def archive_profile(spark: SparkSession, tables_dir: str, preview: bool = False) -> DataFrame:
    """What each column of the archive holds; ``preview`` also prints some of its rows."""
    messages = archive(spark, tables_dir)
    if preview:
        show_rows(messages)
    return quality.archive_profile(messages)
