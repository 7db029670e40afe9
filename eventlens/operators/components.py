"""Connected groups of numbered things, from the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import store


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that it reaches, itself included.

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until each node has one link,
    to its root. The rounds needed grow with the logarithm of the number of nodes,
    whatever the length of chains. Each round is written to the shared folder.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = store(spark, "connected_groups", links)
    while not _is_settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = (both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .distinct())
        larger = store(spark, "connected_groups", larger)
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = store(spark, "connected_groups",
                      smaller.unionByName(smallest.withColumnRenamed("root", "b")).distinct())
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link and no node links to one that links on."""
    forked = links.groupBy("a").count().where("count > 1").select("a")
    onward = links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi")
    return forked.unionByName(onward).isEmpty()
