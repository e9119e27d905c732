"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that links lead to.

    ``links`` has two columns of the same type.  In each round every component
    found so far joins the smallest one next to it; then labels are followed
    to the label of their own node.  The number of rounds grows with the
    logarithm of the longest path.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    pairs = stage(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "links")
    labels = stage(pairs.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct(), "labels")
    while True:
        near = (pairs.join(labels, F.col("b") == F.col("node"))
                .groupBy("a").agg(F.min("label").alias("near")))
        seen = stage(labels.join(near, F.col("node") == F.col("a")).select("node", "label", "near"), "near")
        least = stage(seen.groupBy("label").agg(F.min(F.least("label", "near")).alias("to")), "least")
        moved = stage(seen.join(least, "label").select("node", F.col("label").alias("was"), "to"), "moved")
        follow = moved.select(F.col("node").alias("next"), F.col("to").alias("label"))
        labels = stage(moved.join(follow, F.col("to") == F.col("next")).select("node", "was", "label"), "labels")
        if not labels.where("was <> label").head(1):
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
