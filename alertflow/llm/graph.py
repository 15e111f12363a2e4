"""Connected components of an undirected graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge (columns a and b): columns node and root."""
    return least_known(shortened(edges))


def least_known(links: DataFrame) -> DataFrame:
    """The smallest node that each node has a link to: columns node and root."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def shortened(edges: DataFrame, rounds: int | None = None) -> DataFrame:
    """Links that connect the same nodes by shorter paths, each from a node (a) to a smaller one (b).

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node it knows. All nodes are tied to the smallest they can reach after a
    number of rounds that grows with the logarithm of the longest path. With
    ``rounds``, it stops after so many; more edges can then be added, and the
    work goes on from the shorter paths.
    """
    links = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    done = 0
    while done != rounds and (rounds or not _all_tied_to_roots(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        done += 1
    return links


def _all_tied_to_roots(links: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).filter("up > 1 or up = 1 and least = 0")
    return open_nodes.agg(F.count(F.lit(1))).first()[0] == 0
