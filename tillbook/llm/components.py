"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillbook.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each step gives a node the smallest name among its neighbours and then the
    name that this one has itself, so names travel in leaps and the number of
    steps grows with the logarithm of the longest path.  Minima are taken per task first, so
    a node with very many links is no burden.  Loops and repeated links are
    fine; an empty table gives an empty result.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    rows = both.count()
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    names = stored(names.withColumn("component", F.least("node", "component")), "components", rows)
    while True:
        near = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = names.join(near, "node").withColumn("to", F.least("component", "near"))
        leap = names.select(F.col("node").alias("to"), F.col("component").alias("beyond"))
        step = stored(step.join(leap, "to").select(
            "node", F.least("to", "beyond").alias("component"),
            (F.least("to", "beyond") != F.col("component")).alias("moved")), "components", rows)
        names = step.select("node", "component")
        if not step.where("moved").limit(1).count():
            return names
