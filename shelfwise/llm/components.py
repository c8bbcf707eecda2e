"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbers, one row (node, component) per linked node; component is its smallest node.

    Alternates two steps until every link leads to the smallest node of its component: each node's larger
    neighbours are tied to its smallest neighbour, then its smaller neighbours are. Links never multiply, and the
    number of rounds grows with the logarithm of the component's size.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        tied = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = tied.groupBy("a").agg(F.min("b").alias("m"))
        down = tied.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = materialize(down.select("e.a", "e.b").where("a > b").distinct(), "links")
        if links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                links.groupBy("a").count().where("count > 1").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
