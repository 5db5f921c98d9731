"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, bigint).

    A component is named by its smallest node. Each step takes the smallest
    label among a node's neighbours and then the label of that label, so chains
    shorten geometrically; it ends when no label changes. Only links from nodes whose
    label has just changed are read, as the others have passed theirs on already. A node
    with very many links costs one partial minimum per task.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialise(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    changed = labels.where("node <> component")
    while True:
        near = (both.join(changed.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node", "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("hop"))
        roots = labels.select(F.col("node").alias("hop"), F.col("component").alias("root"))
        moved = materialise(step.join(roots, "hop").select(
            "node", "old", F.least("hop", "root").alias("component")), "labels")
        labels, changed = moved.select("node", "component"), moved.where("old <> component")
        if not changed.limit(1).count():
            return labels
