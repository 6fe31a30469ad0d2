"""Bag comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(row[c]) for c in columns) for row in rows)


def spark_bag(df, columns=None) -> Counter:
    columns = columns or df.columns
    return bag([r.asDict() for r in df.collect()], columns)


def duckdb_bag(con, sql, columns) -> Counter:
    relation = con.sql(sql)
    names = relation.columns
    return bag([dict(zip(names, row)) for row in relation.fetchall()], columns)


def describe_difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in query: {only_left}\nonly in reference: {only_right}"
