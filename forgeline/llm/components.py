"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (a, b) can reach: node, root.

    Nodes take the smallest root among their neighbours and then the root of
    their root, until nothing changes; the number of steps grows with the
    logarithm of the longest chain.
    """
    both = stored(links.select(F.expr("inline(array(struct(a, b), struct(b as a, a as b)))"))
                  .toDF("a", "b").distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near")))
        nearer = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("next"))
        of_root = roots.select(F.col("node").alias("next"), F.col("root").alias("far"))
        step = stored(nearer.join(of_root, "next", "left")
                      .select("node", F.coalesce(F.least("next", "far"), "next").alias("root"),
                              (F.coalesce(F.least("next", "far"), "next") != F.col("root")).alias("moved")), "roots")
        roots = step.select("node", "root")
        if step.where("moved").isEmpty():
            return roots
