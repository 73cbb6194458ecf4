"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node in ``links`` (``a, b``, both long).

    Nodes have the same label exactly if links connect them.  In each round
    every node merges into its smallest neighbour and the links between merged
    nodes vanish; the loop ends when none is left.
    """
    links = tables.stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = labels.select("node", F.col("node").alias("label"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        target = both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to"))
        target = tables.stored(target.select("from", F.least("from", "to").alias("to")), "targets")
        labels = tables.stored(
            labels.join(target, F.col("label") == F.col("from"), "left").select(
                "node", F.coalesce("to", "label").alias("label")
            ),
            "labels",
        )
        a, b = (target.select(F.col("from").alias(f"{x}0"), F.col("to").alias(f"{x}1")) for x in "ab")
        moved = links.join(a, F.col("a") == F.col("a0")).join(b, F.col("b") == F.col("b0"))
        links = tables.stored(
            moved.where("a1 <> b1").select(F.least("a1", "b1").alias("a"), F.greatest("a1", "b1").alias("b")).distinct(),
            "links",
        )
    return labels
