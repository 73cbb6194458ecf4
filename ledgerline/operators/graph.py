"""Customer ids linked through shared national ids (connected components).

The graph is bipartite: holder ids on one side, repaired national ids on the
other.  Components are found by min-label propagation with pointer jumping,
all as DataFrame joins and aggregations:

1. each national id takes the smallest label of its holders,
2. each holder takes the smallest label of its national ids,
3. each holder's label jumps to its label's label (halving chain lengths).

Aggregations combine map-side, so a national id shared by a huge number of
holders is one row per partition before the shuffle.  Each round's labels
are checkpointed (reliably, under ``spark.checkpoint.dir``) to cut lineage,
and the loop runs until no label changes - there is no round limit that
could leave components split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quality import repaired_id_pairs
from ledgerline.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, link: str) -> DataFrame:
    """Component label (smallest node id) of every node.

    ``nodes`` has column ``node``; ``edges`` has ``(node, link)`` pairs; two
    nodes sharing a ``link`` value are connected.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select(node, F.col(node).alias("label")).distinct().checkpoint(eager=True)
    edges = edges.select(node, link).distinct().checkpoint(eager=True)
    while True:
        link_label = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("_l"))
        offered = edges.join(link_label, link).groupBy(node).agg(F.min("_l").alias("_o"))
        stepped = labels.join(offered, node, "left").select(
            node, F.least("label", F.coalesce("_o", "label")).alias("label")
        )
        parent = stepped.select(F.col(node).alias("_p"), F.col("label").alias("_pl"))
        jumped = stepped.join(parent, stepped["label"] == parent["_p"], "left").select(
            node, F.least("label", F.coalesce("_pl", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), node)
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def linked_customer_groups(holders: DataFrame) -> DataFrame:
    """Every known holder id with its group (smallest linked id) and group size."""
    nodes = holders.where(F.col("holder_id").isNotNull()).select("holder_id").distinct()
    edges = repaired_id_pairs(holders)
    labels = connected_components(nodes, edges, "holder_id", "national_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "holder_id", F.col("label").alias("group_id"), "group_size"
    )
