"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` (any order, repeats and self-links allowed);
    the result has one row ``(node, root)`` for each node that some link to another node
    names. Each round points all larger neighbours of a node at its smallest neighbour
    and then does the same among the smaller ones, so chains shorten by a constant factor.
    Minima are aggregated before they are joined back; no node's neighbours are gathered.
    It ends when every node stands once: as a root, or as a leaf with one root.
    """
    edges = stored(links.where("a is not null and b is not null and a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    places = lambda: edges.select("a").union(edges.select("b").distinct())
    while not places().groupBy("a").count().where("count > 1").isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(lowest, F.col("a") == F.col("k"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        large = stored(large, "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        small = (large.join(lowest, F.col("a") == F.col("k"))
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = stored(small, "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
