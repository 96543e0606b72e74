"""Connected components of a graph given as links, without gathering it anywhere.

Alternates two steps until nothing changes: every node's larger neighbours are linked to the node's
smallest neighbour, then every node and its smaller neighbours are.  Each component ends as a star around
its smallest node.  The rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    return (joined.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", F.col("least").alias("low"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of one type) but the roots; root is the smallest node."""
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                        "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
        links = materialize(_small_star(_large_star(links).distinct()).distinct(), "links")
