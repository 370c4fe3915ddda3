"""Connected components of a graph of links, in rounds of joins.

Each round lets every node point at the smallest neighbour it knows
(alternating larger and smaller neighbours), which keeps the number of links
constant and needs a number of rounds that grows with the logarithm of the
longest chain.  Links are checkpointed between rounds, so a lost executor
costs one round; no node's neighbours are ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    return (both.join(least, "node").where("low > node")
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    joined = links.join(least, "node")
    return (joined.where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .unionAll(least.select("node", F.col("least").alias("low"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` that is not its component's smallest.

    ``links`` has two columns of ids; the component of a node is the smallest
    id it can reach.  Null ids link nothing.
    """
    shared_dir(links.sparkSession)
    first, second = links.columns
    links = (links.where(F.col(first) != F.col(second))
             .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        # a set of links is final when another round leaves it as it is
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == state or now[0] == 0:
            return links.select("node", F.col("low").alias("component"))
        state = now
