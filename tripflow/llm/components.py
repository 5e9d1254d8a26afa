"""Connected components of an edge list, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import written


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or the node itself and
    the smaller ones) to the smallest node among them all."""
    if larger_only:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = both.filter("b > a").join(least, "a").select("b", "least")
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = (edges.join(least, "a").select("b", "least").union(least.select("a", "least")))
    return (linked.toDF("a", "b").filter("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for every
    id in ``edges`` (two whole-number columns).

    Nodes are linked to ever smaller ones until each hangs on the smallest of
    its component directly; the rounds grow with the logarithm of a component's
    width.  Every round is written to ``work_dir``, which cuts the lineage."""
    a, b = edges.columns
    stars = written(edges.filter(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                    f"{work_dir}/0")
    state, turn = None, 0
    while True:
        turn += 1
        stars = written(_towards_smallest(_towards_smallest(stars, True), False),
                        f"{work_dir}/{turn}")
        # Links only ever move to smaller nodes, so equal sums mean nothing moved.
        now = stars.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")),
                        F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.toDF("id", "component").union(stars.select("b", "b").distinct())
