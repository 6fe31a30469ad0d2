"""Links between texts, confirmed on their full shingle sets, and the components that they join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.shingles import shingle_sets
from parkwatch.llm.tables import handing_back, slices
from parkwatch.operators.graph import connected_components


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of text keys whose texts share ``percent`` of their shingles or more, as src and dst."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text_a", "text_b"):
                part = rows.to_pydict()
                known = dict(zip(part["a"] + part["b"], part["text_a"] + part["text_b"], strict=True))
                sets = dict(zip(known, shingle_sets([t.encode() for t in known.values()], width), strict=True))
                links = []
                for a, b in zip(part["a"], part["b"], strict=True):
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        links.append((a, b))
                yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())],
                                                 names=["src", "dst"])

    side = {s: texts.select(F.col("text_key").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "text_a", "text_b").mapInArrow(handing_back(compare), "src long, dst long")


def merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` (node, component and more) after joining the components that ``links`` connect."""
    ends = [placed.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")) for end in ("src", "dst")]
    joined = connected_components(links.join(ends[0], "src").join(ends[1], "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    return (placed.join(joined.select(F.col("node").alias("component"), F.col("component").alias("_to")), "component", "left")
            .withColumn("component", F.coalesce("_to", "component")).select(*placed.columns))
