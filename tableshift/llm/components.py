"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the links ``(a, b)``; the label is the component's smallest node.

    Every round ties each node's larger neighbours to its smallest one, and then
    its smaller neighbours. That keeps components whole and turns each of them
    into a star in a number of rounds that grows with the logarithm of its size.
    The smallest neighbour of a node is an aggregate that combines within tasks,
    so a node with very many links needs no task of its own.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Links of the smallest nodes themselves go from a neighbour to that node and so survive.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link")
        )
        links = stored(small.select("link.*").where("a <> b").distinct(), "links")
        centres = links.select(F.col("b").alias("a")).distinct()
        doubled = links.groupBy("a").count().where("count > 1").select("a")
        if links.join(centres, "a", "left_semi").isEmpty() and doubled.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
