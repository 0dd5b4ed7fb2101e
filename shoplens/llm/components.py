"""Connected components of a link table, by repeated contraction.

Each round maps every node to the smallest of itself and its neighbours and
redraws the links between the nodes that remain, until no link is left. Node
ids should be hashes, so that long chains shrink by a constant factor a round.
All tables stay in Spark; each round's tables are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import stored


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``).

    All nodes of a component share one root. Nodes that no link names are left
    out; repeated links and links of a node with itself do no harm.
    """
    links = stored(links.where("a != b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), "b").union(links.select("b", "a"))
        step = stored(ends.groupBy("node").agg(F.least("node", F.min("b")).alias("next")), "link_step")
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            moved = roots.join(step.withColumnRenamed("node", "root"), "root", "left")
            roots = stored(moved.select("node", F.coalesce("next", "root").alias("root")), "link_roots")
        to_a = step.toDF("a", "next_a")
        to_b = step.toDF("b", "next_b")
        drawn = links.join(to_a, "a").select("next_a", "b").join(to_b, "b").where("next_a != next_b")
        links = stored(drawn.select(F.least("next_a", "next_b").alias("a"),
                                    F.greatest("next_a", "next_b").alias("b")).distinct(), "links")
    return roots if roots is not None else links.toDF("node", "root")
