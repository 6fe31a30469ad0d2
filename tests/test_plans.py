"""Physical plans are the ones wanted at scale."""

from __future__ import annotations

from parkwatch.operators import reports
from parkwatch.operators.graph import connected_components
from parkwatch.plans import archive_queries, feed_queries
from parkwatch.plans.catalog import archive


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered_without_python(spark, sf001):
    plan = plan_of(archive_queries.top_codes(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_code_counts_read_only_the_code_column(spark, sf001):
    plan = plan_of(archive_queries.count_by_code(spark, sf001))
    assert "ReadSchema: struct<violationCode:string>" in plan
    assert "PartialHashAggregate" in plan or "HashAggregate(keys=[violationCode" in plan


def test_report_counts_scan_the_archive_once(spark, sf001):
    plan = plan_of(reports.grouped_counts(archive(spark, sf001)))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(archive_queries.filter_alerts(spark, sf001))
    pushed = plan[plan.index("PushedFilters: ["):].split("]", 1)[0]
    for part in ("IsNotNull(droneID)", "IsNotNull(violationCode)", "EqualTo(violationCode,00)"):
        assert part in pushed


def test_feed_binding_broadcasts_the_small_header_table(spark, sf001):
    plan = plan_of(feed_queries.parse_drone_csv(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_component_labels_of_a_long_chain_have_a_small_plan(spark):
    # Takes several rounds; the plan of the last must not hold those of the rounds before it.
    chain = spark.range(40).selectExpr("id src", "id + 1 dst")
    labels = connected_components(chain)
    plan = plan_of(labels)
    assert "InMemoryTableScan" not in plan and "Exchange" not in plan and "Join" not in plan
    assert {r.component for r in labels.collect()} == {0} and labels.count() == 41
