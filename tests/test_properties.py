"""Laws that hold on the real tables, whatever the data holds."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from parkwatch.functions.messages import MESSAGE_FIELDS, decode_messages, encode_message
from parkwatch.operators import calendar, ingest, places, reports
from parkwatch.plans import archive_queries, feed_queries
from parkwatch.plans.catalog import DRONE_LINES, TICKET_LINES, archive, load
from tests.compare import spark_bag


def test_report_counts_sum_to_non_null_codes(spark, sf001):
    messages = archive(spark, sf001)
    codes = messages.where(F.col("violationCode").isNotNull()).count()
    for counts, column in [(reports.count_by_code(messages), reports.CODE_COUNT),
                           (reports.count_by_date(messages), reports.DATE_COUNT),
                           (reports.count_by_location(messages), reports.LOCATION_COUNT)]:
        assert counts.agg(F.sum(column)).first()[0] == codes


def test_grouping_sets_counts_equal_separate_counts(spark, sf001):
    messages = archive(spark, sf001)
    grouped = reports.grouped_counts(messages)
    separate = (reports.count_by_code(messages).select(F.lit("violationCode").alias("dim"),
                                                       F.col("violationCode").alias("key"),
                                                       F.col(reports.CODE_COUNT).alias("count"))
                .unionByName(reports.count_by_date(messages).select(F.lit("time").alias("dim"),
                                                                    F.col("time").alias("key"),
                                                                    F.col(reports.DATE_COUNT).alias("count")))
                .unionByName(reports.count_by_location(messages).select(F.lit("location").alias("dim"),
                                                                        F.col("location").alias("key"),
                                                                        F.col(reports.LOCATION_COUNT).alias("count"))))
    assert spark_bag(grouped) == spark_bag(separate)


def test_accepted_plus_rejected_equal_non_empty_data_lines(spark, sf001):
    for name, bind in [(DRONE_LINES, ingest.bind_drone_lines), (TICKET_LINES, ingest.bind_ticket_lines)]:
        lines = load(spark, sf001, name)
        data = lines.where((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != "")).count()
        bound = bind(lines)
        assert bound.count() == data
        assert bound.where("short").count() + bound.where("not short").count() == data


def test_union_feeds_counts_both_feeds(spark, sf001):
    union = feed_queries.union_feeds(spark, sf001)
    drones = ingest.drone_messages(ingest.bind_drone_lines(load(spark, sf001, DRONE_LINES))).count()
    tickets = ingest.ticket_messages(ingest.bind_ticket_lines(load(spark, sf001, TICKET_LINES))).count()
    assert union.count() == drones + tickets


def test_decoding_undoes_encoding_on_the_archive(spark, sf001):
    messages = archive(spark, sf001)
    encoded = messages.select(encode_message().alias("value"))
    assert spark_bag(decode_messages(encoded)) == spark_bag(messages)
    empty = messages.where(F.coalesce(*MESSAGE_FIELDS).isNull()).select(encode_message().alias("v")).distinct()
    assert [r.v for r in empty.collect()] in ([], ["{}"])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    messages = archive(spark, sf001)
    for build in (reports.count_by_location, calendar.violations_per_typed_day, places.top_locations_per_code):
        one = spark_bag(build(messages.coalesce(1)))
        many = spark_bag(build(messages.repartition(7)))
        assert one == many


def test_top_locations_per_code_equals_single_stage_ranking(spark, sf001):
    messages = archive(spark, sf001)
    staged = places.top_locations_per_code(messages)
    counts = places.located_violations(messages).groupBy("violationCode", "location").agg(
        F.count(F.lit(1)).alias("violations"))
    w = Window.partitionBy("violationCode").orderBy(F.col("violations").desc(), F.col("location").asc())
    plain = counts.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select(*staged.columns)
    assert spark_bag(staged) == spark_bag(plain)


def test_heavy_hitters_are_exact_and_complete(spark, sf001):
    got = {r.location: r.violations for r in archive_queries.heavy_hitter_locations(spark, sf001).collect()}
    rows = archive(spark, sf001).where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())
    total = rows.count()
    exact = {r.location: r["count"] for r in rows.groupBy("location").count().collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.001 * total}


def test_approx_distinct_within_bounds(spark, sf001):
    got = {r.violationCode: r.locations for r in archive_queries.approx_distinct_locations_per_code(spark, sf001).collect()}
    rows = archive(spark, sf001).where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())
    exact = {r.violationCode: r.n for r in rows.groupBy("violationCode").agg(F.countDistinct("location").alias("n")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_actual_counts_within_rank_error(spark, sf001):
    got = {r.q: r.value for r in archive_queries.approx_location_count_quantiles(spark, sf001).collect()}
    rows = archive(spark, sf001).where(F.col("location").isNotNull() & F.col("violationCode").isNotNull())
    counts = sorted(r["count"] for r in rows.groupBy("location").count().collect())
    n = len(counts)
    for q, value in got.items():
        assert value in counts
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks)


def test_stratified_sample_is_a_sub_bag_with_small_codes_whole(spark, sf001):
    sample = archive_queries.stratified_sample_per_code(spark, sf001)
    messages = archive(spark, sf001).where(F.col("violationCode").isNotNull())
    got, full = spark_bag(sample), spark_bag(messages)
    assert all(full[k] >= v for k, v in got.items())
    sizes = {r.violationCode: r["count"] for r in messages.groupBy("violationCode").count().collect()}
    kept = {r.violationCode: r["count"] for r in sample.groupBy("violationCode").count().collect()}
    for code, n in sizes.items():
        if n <= 100:
            assert kept.get(code) == n
        else:
            assert 60 <= kept.get(code, 0) <= 140


def test_published_payloads_are_six_string_members(spark, sf0001):
    published = feed_queries.ingest_drone_csv(spark, sf0001).collect()
    assert published
    for row in published:
        payload = json.loads(row.value)
        assert list(payload) == MESSAGE_FIELDS
        assert all(isinstance(v, str) for v in payload.values())
