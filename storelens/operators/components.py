"""Connected components of an undirected graph held as DataFrames.

Each node's label starts as its own id. In every round it becomes the smallest
label among itself, its neighbours and the node that its label names. A node that
learns a smaller label also passes it to the node that its old label names, so
whole parts of the graph are joined at once and long paths settle in a number of
rounds that grows with the logarithm of their length. At the fixed point every node
carries the smallest id of its component.

Every round is a few joins and aggregations over the edge and label tables. Its
labels are checkpointed to the session's checkpoint folder, so later rounds neither
re-plan nor recompute earlier ones and don't depend on executors that were lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.spread import spread


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id connected to it.

    nodes: column `id`. edges: columns `src`, `dst` between these nodes (either
    direction; self loops and repeats are harmless). Returns `id`, `component`.
    """
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .checkpoint()
    )
    both = spread(both, both.count(), "src")
    labels = nodes.select("id").distinct().withColumn("label", F.col("id"))
    while True:
        offered = (
            both.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offered"))
        )
        heard = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("offered", "label")).alias("label")
        )
        passed = (
            heard.filter(F.col("label") < F.col("old"))
            .groupBy(F.col("old").alias("id"))
            .agg(F.min("label").alias("passed"))
        )
        taken = (
            heard.join(passed, "id", "left")
            .select("id", "old", F.least("label", F.coalesce("passed", "label")).alias("label"))
            .checkpoint()
        )
        named = taken.filter(F.col("label") < F.col("id")).select(F.col("id").alias("label"), F.col("label").alias("next"))
        jumped = (
            taken.join(named, "label", "left")
            .select("id", "old", F.least("label", F.coalesce("next", "label")).alias("label"))
            .checkpoint()
        )
        labels = jumped.select("id", "label")
        if jumped.filter(F.col("label") < F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
