"""Queries without reference SQL against plain-Python versions on real tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from parkwatch.functions.locations import normalize_location
from parkwatch.plans import archive_queries, feed_queries
from parkwatch.plans.catalog import DRONE_LINES, TICKET_LINES, archive, load, records

DRONE_NAMES = ["id", "address", "date", "violationCode", "imageId", "imageCode"]
TICKET_NAMES = ["Ticket", "Plate", "Issue Date", "Violation Code", "House Number", "Street Name", "Precinct", "Note"]


def python_parse(lines, names, cutoff):
    files = defaultdict(list)
    for r in lines:
        files[r.file].append((r.line_no, r.line))
    parsed, rejected = {}, set()
    for name, rows in files.items():
        rows.sort()
        header = next(csv.reader([rows[0][1].removesuffix("\r")]))
        pos = {h: i for i, h in reversed(list(enumerate(header)))}
        for line_no, line in rows[1:]:
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            parsed[(name, line_no)] = [fields[pos[n]] if n in pos and pos[n] < len(fields) else None for n in names]
            if all(f == "" for f in fields[pos[cutoff]:]):
                rejected.add((name, line_no))
    return parsed, rejected


def test_drone_csv_matches_python_csv(spark, sf001):
    lines = load(spark, sf001, DRONE_LINES).collect()
    parsed, rejected = python_parse(lines, DRONE_NAMES, "imageCode")
    got = {(r.file, r.line_no): [r[n] for n in DRONE_NAMES] for r in feed_queries.parse_drone_csv(spark, sf001).collect()}
    want = {k: [v if v != "" else None for v in vals] for k, vals in parsed.items()}
    assert got == want
    got_rejected = {(r.file, r.line_no) for r in feed_queries.rejected_csv_rows(spark, sf001).where("feed = 'drone'").collect()}
    assert got_rejected == rejected


def test_ticket_csv_matches_python_csv(spark, sf001):
    lines = load(spark, sf001, TICKET_LINES).collect()
    parsed, rejected = python_parse(lines, TICKET_NAMES, "Street Name")
    cols = ["ticket", "plate", "issue_date", "violation_code", "house_number", "street_name", "precinct", "note"]
    got = {(r.file, r.line_no): [r[c] for c in cols] for r in feed_queries.parse_ticket_csv(spark, sf001).collect()}
    assert got == {k: [v if v != "" else None for v in vals] for k, vals in parsed.items()}
    published = {(r.file, r.line_no): json.loads(r.value) for r in feed_queries.backfill_ticket_csv(spark, sf001).collect()}
    assert set(published) == set(parsed) - rejected
    for key, value in list(published.items())[:2000]:
        house, street = parsed[key][4] or "", parsed[key][5] or ""
        assert value == {"location": f"{house} {street}", "time": parsed[key][2] or "",
                         "violationCode": parsed[key][3] or ""}


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}, groups


def _within_one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = (a, b) if len(a) < len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_location_clusters_match_brute_force(spark, sf0001):
    got = {r.location_key: (r.cluster, r.spellings) for r in archive_queries.location_clusters(spark, sf0001).collect()}
    keys = {normalize_location(r.location) for r in archive(spark, sf0001).where("location is not null")
            .select("location").distinct().collect()}
    by_house = defaultdict(list)
    for k in keys:
        house = re.match(r"[0-9]*", k).group(0)
        by_house[house].append((k, k[len(house):]))
    edges = [(a, b) for members in by_house.values() for i, (a, ra) in enumerate(members)
             for b, rb in members[i + 1:] if _within_one_edit(ra, rb)]
    _, groups = _components(edges, keys)
    want = {}
    for members in groups.values():
        for k in members:
            want[k] = (min(members), len(members))
    assert got == want


def test_drone_location_groups_match_brute_force(spark, sf0001):
    got = {r.droneID: (r.group, r.drones, r.locations) for r in archive_queries.drone_location_groups(spark, sf0001).collect()}
    pairs = {(r.droneID, normalize_location(r.location)) for r in archive(spark, sf0001)
             .where("droneID is not null and location is not null").select("droneID", "location").collect()}
    nodes = {("d", d) for d, _ in pairs} | {("l", k) for _, k in pairs}
    _, groups = _components([(("d", d), ("l", k)) for d, k in pairs], nodes)
    want = {}
    for members in groups.values():
        drones = sorted(n for kind, n in members if kind == "d")
        locations = [n for kind, n in members if kind == "l"]
        for d in drones:
            want[d] = (drones[0], len(drones), len(locations))
    assert got == want


FIELDS = ["droneID", "location", "time", "violationCode", "imageID", "image"]


def _python_object(value):
    if value is None or len(value) == 0:
        return None, "bad"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None, "bad"
    return (obj, "ok") if isinstance(obj, dict) else (None, "bad")


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _distinct_python_records(spark, tables_dir, *names):
    seen = {}
    for r in records(spark, tables_dir, *names).collect():
        seen.setdefault((r.topic, r.partition, r.offset), r)
    return seen


def test_precinct_counts_match_python_csv(spark, sf001):
    lines = load(spark, sf001, TICKET_LINES).collect()
    parsed, rejected = python_parse(lines, TICKET_NAMES, "Street Name")
    tickets, streets, codes = Counter(), defaultdict(set), defaultdict(Counter)
    for key, fields in parsed.items():
        if key in rejected:
            continue
        precinct = (fields[6] or "").strip() or None
        tickets[precinct] += 1
        if fields[5]:
            streets[precinct].add(fields[5])
        if fields[3]:
            codes[precinct][fields[3]] += 1
    want = {}
    for precinct, n in tickets.items():
        best = min(codes[precinct].items(), key=lambda kv: (-kv[1], kv[0])) if codes[precinct] else (None, None)
        want[precinct] = (n, len(streets[precinct]), best[0], best[1])
    got = {r.precinct: (r.tickets, r.streets, r.top_code, r.top_code_tickets)
           for r in feed_queries.ticket_precinct_counts(spark, sf001).collect()}
    assert got == want
