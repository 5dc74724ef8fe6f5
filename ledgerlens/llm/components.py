"""Connected components of an undirected graph held in a DataFrame.

Alternates two star operations: every node first hangs its larger neighbours,
then its smaller ones, onto the smallest node it can see. Both are one minimum
per node and one join, so a node with very many links costs partial aggregates
and a join that adaptive execution may split, never one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import shared_dir


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``component_id``) of every node (``id``) that has a link.

    ``edges`` has two columns of long ids in either order; repeats and self
    links change nothing, links with a null end are ignored. Nodes without a
    link to another node, and those that are their own smallest node, don't
    appear in the result. Each round is checkpointed in the shared folder.
    """
    shared_dir(edges.sparkSession)
    one, other = (F.col(c).cast("long") for c in edges.columns[:2])
    stars = (
        edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
        .where(one.isNotNull() & other.isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    stars, seen = stars.checkpoint(), None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = mark
        stars = _hang_smaller(_hang_larger(stars)).checkpoint()
