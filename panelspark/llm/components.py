"""Connected components of a large graph, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of edges ``a``, ``b`` (long).

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise, until only stars are left. That
    takes about log(n) rounds, long chains included. Smallest neighbours are
    pre-aggregated, so a node with very many edges does not gather in one task.
    Every round is written to the checkpoint folder.
    """
    links = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # In a star every node points to the centre alone, the centre to itself.
        ends = links.union(links.select("b", "b")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"), F.max("b").alias("other"))
        if ends.where("component <> other").isEmpty():
            return ends.select("node", "component")
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        links = checkpointed(joined.select("b", "low").union(joined.select("a", "low")).toDF("a", "b").where("a <> b").distinct())
