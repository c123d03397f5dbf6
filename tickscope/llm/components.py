"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node of ``edges(a, b)``.

    Each round points every node at the smallest node among its neighbours' parents, and then at
    that one's own parent, so long chains shrink by halves. Minima are combined before the
    shuffle, which keeps hubs cheap. Rounds end when no parent changes; each is checkpointed, so
    a lost executor repeats one round at most.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a <> b").distinct().checkpoint()
    parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("p"))
    parents = parents.select("node", F.least("node", "p").alias("parent")).checkpoint()
    while True:
        seen = (both.join(parents.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("parent").alias("near")))
        nearest = (parents.join(seen, "node")
                   .select("node", F.col("parent").alias("was"), F.least("parent", "near").alias("hop")))
        top = parents.select(F.col("node").alias("hop"), F.col("parent").alias("top"))
        moved = nearest.join(top, "hop").select("node", "was", F.least("hop", "top").alias("parent")).checkpoint()
        parents = moved.select("node", "parent")
        if moved.where("was <> parent").isEmpty():
            return parents.withColumnRenamed("parent", "component")
