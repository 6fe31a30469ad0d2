"""Connected components of an undirected graph held as an edge table.

Each node takes the smallest node id of its component as its label. Labels
spread by repeated min-propagation over the edges, and each round then jumps
every label to its own label's label (a node of the same component), so a
long chain converges in far fewer rounds than its length. Every round is a
few joins and an aggregation, run until no label changes. It writes its label
table into the shared checkpoint folder and the next round reads that, so plans stay
as small as those of the first round and a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.session import work_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src``, ``dst``).

    ``nodes`` (column ``node``) adds isolated nodes. The loop ends when a
    round changes no label, which takes at most the graph's diameter rounds
    and usually about its logarithm.
    """
    ways = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("src", "dst"), ("dst", "src"))])
    both = _written(edges.select(F.inline(ways))
                    .where(F.col("a") != F.col("b"))
                    .distinct(), "component-edges")
    ids = both.select(F.col("a").alias("node"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select("node"))
    labels = _written(ids.distinct().withColumn("component", F.col("node")), "component-labels")
    while True:
        own = labels.withColumn("_old", F.col("component"))
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        spread = (own.unionByName(offered, allowMissingColumns=True)
                  .groupBy("node").agg(F.min("component").alias("component"), F.min("_old").alias("_old")))
        # Jump through the label table of the previous round, which is
        # already written, rather than recomputing this round's spread.
        hops = labels.select(F.col("node").alias("component"), F.col("component").alias("_hop"))
        updated = _written(spread.join(hops, "component", "left")
                           .select("node", F.least("component", F.coalesce("_hop", "component")).alias("component"), "_old")
                           .select("node", "component", (F.col("component") < F.col("_old")).alias("_changed")), "component-labels")
        labels = updated.select("node", "component")
        if updated.where("_changed").isEmpty():
            return labels
