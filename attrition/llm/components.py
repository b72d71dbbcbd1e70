"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.session import cut_lineage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by
    its smallest node.  Links with a null end or equal ends are ignored.

    Alternates two steps that point each node's neighbours to the smallest
    node known there, until every node points straight at its component's
    smallest node.  Work per step is linear in the links, and the number of
    steps grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = cut_lineage(edges.where("u > v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = larger.where("u > v").distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        smaller = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(smaller.unionByName(low.withColumnRenamed("low", "v")).where("u > v").distinct(), "links")
        row = edges.agg(
            F.count("*"), F.countDistinct("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
