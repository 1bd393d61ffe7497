"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.session import checkpoint_dir


def _hang(links: DataFrame, below: bool) -> DataFrame:
    """Link each node's neighbours on one side of it to the smallest node around it."""
    if below:
        around = links
    else:
        around = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = around.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    side = F.col("low") < F.col("node") if below else F.col("low") > F.col("node")
    moved = around.join(least, "node").where(side).select(F.col("low").alias("node"), F.col("least").alias("low"))
    if below:
        moved = moved.unionByName(least.withColumnRenamed("least", "low"))
    return moved.where("low < node").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` that has a link to another node.

    ``links`` has two columns of one orderable type; direction, repeats and loops do not matter, rows with a
    null are ignored. Neighbours are hung on the smallest node around, in turn from above and from below, until
    only stars are left. That takes a number of steps that grows with the logarithm of the nodes, also for
    long chains, and groups are reduced before each shuffle, so a node with very many links is no burden.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("low") < F.col("node"))).distinct())
    links = links.checkpoint()
    state = None
    while True:
        links = _hang(_hang(links, below=False), below=True).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)
