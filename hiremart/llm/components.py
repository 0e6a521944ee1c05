"""Connected components of a large graph, with DataFrame operations only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end of ``edges`` (a, b).

    Labels spread along edges and then jump to their label's label, so long
    chains close in few rounds.  Each round is stored in the shared folder:
    lineage stays short and a lost executor costs one round at most.  A hub
    with many edges is a plain join key on both sides, which adaptive
    execution can split.  Nulls are no nodes; an edgeless table gives no rows.
    """
    both = written(
        edges.select("a", "b").union(edges.select("b", "a")).where("a is not null and b is not null"), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).select(
            F.col("a").alias("node"), "component", F.lit(None).cast(labels.schema["component"].dataType).alias("before"))
        spread = (labels.withColumn("before", F.col("component")).union(heard)
                  .groupBy("node").agg(F.min("component").alias("component"), F.min("before").alias("before")))
        targets = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = written(
            spread.join(targets, "component", "left")
            .select("node", F.least("component", "further").alias("component"), "before"), "labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let ``label`` (for each node the smallest one of its group) take in links between nodes, in place."""
    while len(a):
        left, right = label[a], label[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while (label[label] != label).any():
            label[:] = label[label]
