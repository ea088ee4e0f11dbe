"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every node starts with its own id
as label; each round a node takes the smallest label among itself and its
neighbours, then the label of its label.  Rounds repeat until no label
changes, and take about the logarithm of the graph's diameter once pointer
jumping kicks in.  Each round is a pair of joins and a grouped minimum, so
no node's neighbourhood is collected anywhere.  Every round's labels are
written as a reliable checkpoint, which cuts the lineage (otherwise each round
would recompute all earlier ones) and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.plans.store import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component, size): component is the smallest id connected to ``id``.

    ``nodes`` has column ``id``; ``edges`` has columns ``src`` and ``dst``
    (both node ids, either direction).  Isolated nodes are their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct()
    both = both.checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    changed = 1
    while changed:
        # smallest label among the node and its neighbours
        via_edges = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label")
        spread = labels.unionByName(via_edges).groupBy("id").agg(F.min("label").alias("label"))
        # pointer jumping: take the label of the label
        jumped = (
            spread.alias("a")
            .join(spread.alias("b"), F.col("a.label") == F.col("b.id"), "left")
            .select(F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        )
        jumped = jumped.checkpoint()
        changed = jumped.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")
