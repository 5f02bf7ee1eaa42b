"""Find documents that hold passages of a benchmark, even with some words changed.

Spaced seeds look for common places: a seed hashes some tokens of a window and
skips the others, so a changed word at a skipped place does no harm.  ``SEEDS``
are chosen so that wherever two of ten tokens differ, one of them still hits.
At each hit, the document and the benchmark item are laid side by side and their
tokens compared: a passage counts if ``share`` of ``window`` tokens in a row agree.

Documents are scanned in place against the benchmark's seed hashes, which are
broadcast in blocks of bounded size.  A larger benchmark takes more blocks, never
larger ones.

Tokens are runs of letters and digits, lower-cased.  Items with fewer than
``MIN_TOKENS`` tokens are too short for the seeds.  Such words stand in many texts that
don't come from the benchmark, so they count only where they are all that a document has.
Null and empty texts on either side match nothing; repeated rows are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import row_key, staged

#: Places of a window that each seed hashes.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7), (0, 1, 4, 6, 7))

MIN_TOKENS = 1 + max(seed[-1] for seed in SEEDS)

#: Seeds of the benchmark that one broadcast may hold, about 50 bytes each.
BLOCK_SEEDS = 200_000


def tokens(text: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.split(F.coalesce(words, F.lit("")), " ")


def _seeded(df: DataFrame, keep: list[str], short: list[int]) -> DataFrame:
    """A row per token position ``at`` and seed: its ``hash``.  ``df`` has ``words``.

    Texts and items with as many tokens as ``short`` lists are hashed as a whole too.
    """
    placed = df.select(*keep, "words", F.posexplode("words").alias("at", "first"))
    size = F.size("words")
    fits = [(seed, F.col("at") + seed[-1] < size) for seed in SEEDS]
    fits += [(range(n), (F.col("at") == 0) & (size == n)) for n in short]
    hashes = [
        F.when(fit, F.xxhash64(F.lit(k), "first", *[F.get("words", F.col("at") + place) for place in seed[1:]]))
        for k, (seed, fit) in enumerate(fits)
    ]
    return placed.select(*keep, "words", "at", F.explode(F.array(*hashes)).alias("hash")).where("hash IS NOT NULL")


def _agrees(window: int, share: float) -> Column:
    """True if enough of ``window`` neighbouring tokens of ``passage`` and ``item`` agree; short items count whole."""
    same = F.transform(
        F.sequence(F.lit(0), F.size("passage") - 1),
        lambda i: (F.get("passage", i) == F.get("item", i + F.greatest(-F.col("start"), F.lit(0)))).cast("int"),
    )
    length = F.least(F.lit(window), F.size("item"))
    return F.exists(
        F.sequence(F.lit(1), F.greatest(F.size("passage") - length + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice(same, i, length), F.lit(0), lambda a, x: a + x) >= F.ceil(length * share),
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.8, block_seeds: int = BLOCK_SEEDS
) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage: ``doc_id``, ``item_id``, ``key``, ``start``.

    ``start`` is the document's token at which the item starts, below 0 if it
    starts before the text; ``key`` is the document's ``row_key``.
    """
    items = staged(
        benchmark.select("item_id", tokens(F.col("text")).alias("words")).where("words[0] <> ''"), "benchmark"
    )
    size = F.size("words")
    short = sorted(r[0] for r in items.where(size < MIN_TOKENS).select(size).distinct().collect())
    seeds = staged(
        _seeded(items, ["item_id"], short).groupBy("hash").agg(
            F.collect_set(F.struct("item_id", F.col("at").alias("item_at"), F.size("words").alias("item_size"))).alias("places")
        ),
        "benchmark-seeds",
    )
    blocks = max(1, -(-seeds.count() // block_seeds))
    texts = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), tokens(F.col("text")).alias("words"))
    found = None
    for block in range(blocks):
        part = seeds.where(F.pmod("hash", F.lit(blocks)) == block)
        hits = _seeded(texts, ["doc_id", "key"], short).join(F.broadcast(part), "hash")
        found = hits if found is None else found.unionByName(hits)
    start = F.col("at") - F.col("place.item_at")
    passages = (
        found.select("doc_id", "key", "words", "at", F.explode("places").alias("place"))
        .select(
            "doc_id", "key", F.col("place.item_id").alias("item_id"), start.alias("start"),
            F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("place.item_size") + F.least(start, F.lit(0))).alias("passage"),
        )
        .groupBy("doc_id", "key", "item_id", "start")
        .agg(F.first("passage").alias("passage"))
    )
    return (
        passages.join(items.withColumnRenamed("words", "item"), "item_id")
        .where(_agrees(window, share))
        .groupBy("doc_id", "key", "item_id")
        .agg(F.min("start").alias("start"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark."""
    leaked = find_passages(docs, benchmark, **options).select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    return rows.join(leaked, "key", "left_anti").select("row.*")
