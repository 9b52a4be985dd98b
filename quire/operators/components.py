"""Connected components of links between rows, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import save_table


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Each round links every node's larger neighbours to the smallest neighbour,
    then does the same for the smaller ones, until all nodes hang on their
    component's smallest node. No node's neighbours are ever gathered, and the
    joins merge, so that no round sends nodes through the driver.
    """
    links = save_table(links.select("a", "b").where("a <> b"), "links")
    before = None
    while True:
        ways = _both_ways(links)
        least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = ways.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                 .union(least).distinct())
        links = save_table(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
