"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.common import written


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (node, neighbour) with the least of the node and its neighbours."""
    least = pairs.groupBy("node").agg(F.min("neighbour").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each node that has a link; the component is the least node that can be reached.

    Alternates two steps until nothing changes. Large-star links each larger neighbour of a node to the least
    node around it; small-star does so for the node and its smaller neighbours. Both keep what is connected,
    and the number of links never grows. Links of a node to itself, or with a null end, are left out.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"), (F.col(a) != F.col(b)).alias("proper"))
    links = written(links.where("proper").select("node", "neighbour").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        large = (_with_least(both).where("neighbour > node")
                 .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).distinct())
        near = _with_least(large)
        small = near.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).unionByName(
            near.select("node", F.col("least").alias("neighbour")))
        links = written(small.where("node != neighbour").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("neighbour").alias("component"))
        state = now
