"""Mix a corpus to target weights: a token budget for each domain, language and source.

The budget flows down a tree.  At each node, children share what the node got
in proportion to their weights; a child with too few tokens takes what it has
and its shortage goes to its siblings.  A whole subtree's tokens bound what it
gets, so a shortage leaves a node only when no sibling below it has tokens left.

A leaf's share is then read off a seeded order of its documents: whole epochs
first, then the shortest prefix of the next epoch's order that reaches the rest.
The prefix is found by narrowing the range of the random order twice, so that no
task sorts a whole source, however large.

Null levels form a node of their own named ``unknown``.  Documents without a
token are never chosen.  Repeated rows are chosen together.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import row_key, staged

LEVELS = ("domain", "lang", "source")


def allocate(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int) -> DataFrame:
    """Adds ``share``, in tokens, to one row per leaf with ``LEVELS`` and ``tokens``.

    ``weights`` gives a node's weight by level and value; others weigh 1.
    """
    leaves = leaves.withColumn("root", F.lit(0))
    above = leaves.groupBy("root").agg((F.sum("tokens") * budget_share).alias("share"))
    for depth, level in enumerate(LEVELS, 1):
        path, parent = ["root", *LEVELS[:depth]], ["root", *LEVELS[: depth - 1]]
        known = {k: float(v) for k, v in weights.get(level, {}).items()}
        weight = F.lit(1.0)
        for value, w in known.items():
            weight = F.when(F.col(level) == value, F.lit(w)).otherwise(weight)
        nodes = leaves.groupBy(path).agg((F.sum("tokens") * max_epochs).alias("room")).withColumn("weight", weight)
        above = _fill(nodes.join(above, parent).where("weight > 0"), parent).select(*path, "share")
    return leaves.join(above, ["root", *LEVELS]).drop("root")


def _fill(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share out ``share`` among siblings by ``weight``, none above its ``room``.

    Siblings fill up in the order of room per weight.  One is full when the
    level at which it fills up costs no more than the parent has.
    """
    siblings = Window.partitionBy(parent)
    order = siblings.orderBy(F.col("room") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nodes = nodes.withColumn("full", before + F.col("room") / F.col("weight") * onward <= F.col("share"))
    taken = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    rest = F.least((F.col("share") - taken) / open_weight * F.col("weight"), F.col("room"))
    return nodes.withColumn("share", F.when(F.col("full"), F.col("room").cast("double")).otherwise(rest))


def _order(seed: int) -> Column:
    """A document's place in its leaf's next epoch: 64 random bits."""
    return F.xxhash64(F.lit(seed), F.col("epochs"), F.col("key"))


def choose(
    docs: DataFrame,
    domain: Column,
    tokens: Column,
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """One row per document and epoch in which it is read: ``doc_id``, ``key``, ``LEVELS``, ``tokens``, ``epoch``.

    ``budget_share`` is the size of the mix as a part of all tokens; a document
    is read at most ``max_epochs`` times.
    """
    name = lambda c: F.coalesce(c.cast("string"), F.lit("unknown"))
    sized = staged(
        docs.select(
            F.col("doc_id"),
            row_key(F.col("doc_id"), F.col("text")).alias("key"),
            name(domain).alias("domain"), name(F.col("lang")).alias("lang"), name(F.col("source")).alias("source"),
            F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        ).where("tokens > 0"),
        "mix-sizes",
    )
    leaf = list(LEVELS)
    leaves = staged(sized.groupBy(leaf).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    shares = staged(
        allocate(leaves, weights, budget_share, max_epochs)
        .withColumn("epochs", F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int"))
        .select(*leaf, "epochs", F.greatest(F.col("share") - F.col("epochs") * F.col("tokens"), F.lit(0.0)).alias("rest")),
        "mix-shares",
    )
    placed = sized.join(shares, leaf).withColumn("place", _order(seed))
    cut, depth = shares.select(*leaf, "rest", F.lit(0).alias("band")), 0
    for depth in (8, 16):
        # In the band that holds the cut so far, find the 256th part in which the rest is reached.
        band = F.shiftrightunsigned("place", 64 - depth).cast("int")
        parts = (
            placed.select(*leaf, band.alias("part"), "tokens")
            .join(cut, leaf)
            .where(F.shiftright("part", 8) == F.col("band"))
            .groupBy(*leaf, "part", "rest")
            .agg(F.sum("tokens").alias("tokens"))
        )
        upto = F.sum("tokens").over(Window.partitionBy(leaf).orderBy("part"))
        cut = (
            parts.withColumn("upto", upto)
            .where(F.col("upto") - F.col("tokens") < F.col("rest"))
            .groupBy(leaf)
            .agg(F.max_by(F.struct("part", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest")), "part").alias("last"))
            .select(*leaf, F.col("last.rest").alias("rest"), F.col("last.part").alias("band"))
        )
        cut = staged(cut, "mix-cuts")
    band = F.shiftrightunsigned("place", 64 - depth).cast("int")
    placed = placed.drop("rest").join(cut, leaf, "left").withColumn("part", band)
    earlier = Window.partitionBy(leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    edge = placed.where("part = band").withColumn("before", before).where("before < rest")
    columns = ["doc_id", "key", *leaf, "tokens"]
    return (
        placed.where("epochs > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"))
        .unionByName(placed.where("part < band").select(*columns, F.col("epochs").alias("epoch")))
        .unionByName(edge.select(*columns, F.col("epochs").alias("epoch")))
    )


def mix(docs: DataFrame, domain: Column, tokens: Column, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``mix_epoch``, one row per reading of a document."""
    chosen = choose(docs, domain, tokens, **options).groupBy("key").agg(F.collect_set("epoch").alias("epochs"))
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    rows = rows.join(chosen, "key").select("row", F.explode("epochs").alias("mix_epoch"))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "mix_epoch"], "mix_epoch")
