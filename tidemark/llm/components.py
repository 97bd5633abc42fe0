"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to one node of its component: (node, component).

    In every round each node joins the neighbour that comes first in an order
    drawn anew, and the links between joined nodes go. At least about half of
    the nodes disappear per round, chains and stars alike, so the number of
    rounds grows with the logarithm of the largest component.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = saved(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                   .withColumn("component", F.col("node")), "labels")
    for turn in range(100):
        if links.isEmpty():
            break
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("o"), F.col(c).alias("v"))
        both = links.union(links.select("b", "a"))
        joins = saved(
            both.groupBy("a").agg(F.min(order("b")).alias("first"))
            .where(F.col("first") < order("a")).select(F.col("a").alias("from"), F.col("first.v").alias("to")),
            "joins",
        )
        now = lambda table, column: table.join(joins, table[column] == joins["from"], "left").withColumn(
            column, F.coalesce("to", column)).drop("from", "to")
        labels = saved(now(labels, "component"), "labels")
        links = saved(now(now(links, "a"), "b").where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
