"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import staged


def _to_least(links: DataFrame, among: str) -> DataFrame:
    """Link what hangs together with each ``node`` to its least neighbour.

    ``links`` has ``node`` and ``other``.  The minimum is aggregated before it
    is joined, so that a node with very many links is no single task's work.
    """
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.join(least, "node").where(among)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least node, for the nodes of ``edges`` (``a``, ``b``) that aren't least.

    Two steps alternate until nothing changes: each node links its larger
    neighbours to its least one, then its smaller neighbours and itself.  The
    edges stay as many as they are or fewer, and end as one star a component.
    """
    edges = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_least(both, "other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _to_least(larger, "true")
        smaller = (
            smaller.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(smaller.select("node", F.col("least").alias("other")))
            .distinct()
        )
        edges = staged(smaller, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("other", "component")
        before = now
