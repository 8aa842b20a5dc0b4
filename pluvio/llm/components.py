"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); component is the smallest id reachable.

    Each pass merges every vertex into its smallest neighbour and keeps the links between
    what is left, so the number of passes grows with the logarithm of a component's
    length. Ids of one component never meet in one task: minima are combined before they
    are shuffled.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy("a").agg(F.min("b").alias("b"))
        roots = stored(nearest.select(F.col("a").alias("at"), F.least("a", "b").alias("root")), "roots")
        moved = labels.join(roots, labels["component"] == roots["at"], "left")
        labels = stored(moved.select("id", F.coalesce("root", "component").alias("component")), "labels")
        left = links.join(roots, links["a"] == roots["at"]).select(F.col("root").alias("a"), "b")
        both = left.join(roots, left["b"] == roots["at"]).select("a", F.col("root").alias("b"))
        links = stored(both.where("a <> b").distinct(), "links")
    return labels
