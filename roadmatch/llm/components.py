"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

#: Links for each task that writes them: a small graph makes few files, whatever the shuffle partitions.
LINKS_PER_TASK = 200_000


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every linked node.

    ``links`` has two long columns ``a`` and ``b``. Each round ties all neighbours of a node to
    the smallest of them, first the larger neighbours and then the smaller ones, which leaves a
    star for each component after about as many rounds as its width has binary digits. Nodes
    without links to others don't occur; an empty table gives no rows.
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    state, tasks = None, 1 + links.count() // LINKS_PER_TASK
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(tasks)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a").coalesce(tasks)
        smaller = tied.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        links = checkpoint(smaller.coalesce(tasks).distinct().coalesce(tasks))
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
