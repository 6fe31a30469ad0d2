"""The command-line jobs chained over CSV files written by the test."""

from __future__ import annotations

import os
import tempfile

from parkwatch.plans import cli
from parkwatch.sources import tables
from parkwatch.sources.table_sets import TableSet
from parkwatch.streaming.alerts import OUTBOX, OUTBOX_TABLE
from tests.test_operators import DRONE_LINES, TICKET_LINES


def write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")


def test_csv_files_to_reports_and_outbox(spark):
    root = tempfile.mkdtemp(prefix="cli-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    write(f"{root}/in/drones/a.csv", DRONE_LINES)
    write(f"{root}/in/tickets/t.csv", TICKET_LINES)
    topics = f"{root}/topics"
    cli.main(["ingest-drones", "--input", f"{root}/in/drones", "--topic-dir", topics, "--quarantine", f"{root}/q/d"])
    cli.main(["backfill-tickets", "--input", f"{root}/in/tickets", "--topic-dir", topics,
              "--quarantine", f"{root}/q/t"])
    cli.main(["archive", "--topic-dir", topics, "--output", f"{root}/archive", "--checkpoint", f"{root}/c/a", "--once", "--telemetry"])
    cli.main(["repair-archive", "--topic-dir", topics, "--output", f"{root}/repaired"])
    cli.main(["route-alerts", "--topic-dir", topics, "--alert-topic-dir", f"{root}/alerts", "--checkpoint",
              f"{root}/c/r", "--once"])
    cli.main(["outbox", "--topic-dir", f"{root}/alerts", "--output", f"{root}/outbox", "--checkpoint",
              f"{root}/c/o", "--recipient", "ops@example.invalid", "--once"])
    cli.main(["merge-files", "--archive", f"{root}/archive"])
    cli.main(["reports", "--archive", f"{root}/archive", "--output", f"{root}/viz"])

    assert spark.read.parquet(f"{root}/q/d").count() == 2
    assert spark.read.parquet(f"{root}/q/t").count() == 2
    assert tables.read_archive(spark, f"{root}/archive").count() == 8
    assert tables.read_telemetry(spark, f"{root}/archive").where("battery is null").count() == 8
    assert tables.read_archive(spark, f"{root}/repaired").exceptAll(tables.read_archive(spark, f"{root}/archive")).isEmpty()
    assert tables.read_archive(spark, f"{root}/repaired").count() == 8
    bodies = [r.body for r in TableSet(spark, f"{root}/outbox").read(OUTBOX_TABLE, OUTBOX).collect()]
    assert len(bodies) == 2 and any("&lt;b&gt;Pier &amp; Dock&lt;/b&gt;" in b for b in bodies)
    codes = {r.violationCode: int(r.number_of_violations)
             for r in tables.read_report_csv(spark, f"{root}/viz/top10Viol", ["violationCode", "number_of_violations"]).collect()}
    assert codes == {"00": 3, "12": 1, "0": 1, "21": 1, "": 1, "38": 1}
    locations = [r.location for r in tables.read_report_csv(spark, f"{root}/viz/topViolPerLoc",
                                                            ["location", "n"]).collect()]
    assert " OAK LN" in locations
