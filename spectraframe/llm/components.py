"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spectraframe.plans.workspace import materialize


PARTITION_LINKS = 200_000


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    roots = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    return (
        both.where("near > node").join(roots, "node").select(F.col("near").alias("a"), F.col("root").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    roots = down.groupBy("node").agg(F.min("near").alias("root"))
    hung = down.join(roots, "node").select(
        F.explode(F.array("node", "near")).alias("a"), F.col("root").alias("b")
    )
    return hung.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (``a``, ``b``: bigint) with the smallest node of its component.

    Returns ``node`` and ``root`` for every node but the roots themselves.  Both kinds
    of step keep components whole and pull nodes towards their smallest member; the
    number of rounds grows with the logarithm of the longest path.  Each round is
    stored, so a lost executor costs no earlier round.  Few links stay in few partitions,
    which spares the many small files of a round.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = F.struct(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
    before = None
    while (now := edges.agg(mark).first()[0]) != before and now[0]:
        before = now
        parts = -(-now[0] // PARTITION_LINKS)
        hung = _large_star(edges.coalesce(parts)).coalesce(parts)
        edges = materialize(_small_star(hung).coalesce(parts))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
