"""Connected components of links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stage


def is_star_forest(tree: DataFrame) -> bool:
    """Whether every u has one v, and no v hangs on another id."""
    ends = tree.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("hangs")),
                                         F.struct(F.col("v").alias("id"), F.lit(0).alias("hangs")))).alias("e"))
    ids = ends.groupBy("e.id").agg(F.sum("e.hangs").alias("hangs"), F.min("e.hangs").alias("least"))
    return not ids.agg(F.expr("count_if(hangs > 1 or hangs = 1 and least = 0)")).first()[0]


def components(links: DataFrame) -> DataFrame:
    """For each id in the links (columns a and b), the smallest id it can
    reach: node, component.  Links are read several times, so stage them.

    Each pass hangs all larger neighbours of an id, then all smaller ones, on
    the smallest, until every component is a star.  The number of passes grows
    with the logarithm of the longest chain; a much-linked id is reduced to
    its minimum before the shuffle and split in the join."""
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while not is_star_forest(tree):
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        joined = hung.join(hung.groupBy("u").agg(F.min("v").alias("m")), "u")
        ends = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        tree = stage(ends.where("u <> v").distinct(), "links")
    return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        tree.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
