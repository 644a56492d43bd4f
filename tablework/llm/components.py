"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the least node of its component: columns node and root.

    ``links`` has columns a and b of one orderable type. Each step hangs the larger neighbours of
    a node, then its smaller ones, on the least node around it. The number of steps grows with
    the logarithm of a component's width. Every step is checkpointed. Nodes without a link to
    another node are absent.
    """
    edges = _down(links)
    seen = None
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m"))
        hung = _down(around.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")))
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(_down(hung.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.*")))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct()
