"""Group near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits are linked.  Their 64 bits
are cut into partitions, each with a number of bits that may differ there, so
that any two linked fingerprints agree closely enough in at least one partition:
the allowances, each plus one, sum up to the distance plus one.  Correlated bits go
into the same partition, which leaves the others more selective, and the number of
partitions and their allowances are those for which a dynamic program expects the
least work, given how the bits of the whole corpus are distributed.

A bucket holds the fingerprints that agree in a partition but for the allowed
bits.  Within a bucket, a search that visits each fingerprint once finds a tree of
true links, never all pairs.  Large buckets are cut into blocks, and every two
blocks meet in a group of bounded size.

Equal fingerprints are worked on once.  A document without words has the
fingerprint zero.  A null id doesn't count as a group's smallest id; a group that
has no other has a null id.  An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import row_key, staged
from pitwall.llm.components import connected_components

BITS = 64
SEED = 42

#: Fingerprints in a block; a group of a large bucket holds two blocks.
BLOCK = 4096

#: What it costs to shuffle a fingerprint to a bucket, in comparisons of two fingerprints.
BUCKET_COST = 200.0


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the text's word shingles, as an unsigned number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hash_of, ones, count = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), len(words) - size + 1
    while chunk := [hash_of(joined[a:b], SEED) for a, b in itertools.islice(spans, 1 << 16)]:
        bits = np.unpackbits(np.array(chunk, dtype="<u8").view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, BITS // 8)
        # Bits are bytes of 0 or 1 here: up to 255 rows add up without a carry.
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``key`` (the row's contents) and ``print``, the fingerprint as a signed number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), simhash(F.col("text")).alias("print"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, in how many both are set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy().view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(-1, BITS * BITS), "n": np.concatenate([[n], both.ravel()])})

    cells = prints.mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    if cells.empty:
        return 0, np.zeros((BITS, BITS))
    n = cells.sort_values("cell")["n"].to_numpy()
    return int(n[0]), n[1:].reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` of like size, correlated ones together."""
    mean = np.diag(both) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((both / n - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        rest = sorted(free)
        group = [rest[int(related[np.ix_(rest, rest)].sum(axis=1).argmax())]]
        while len(group) < len(rest) // left:
            others = sorted(free - set(group))
            group.append(others[int(related[np.ix_(others, group)].mean(axis=1).argmax())])
        groups.append(sorted(group))
        free -= set(group)
    return groups


def expected_work(group: list[int], mean: np.ndarray, n: int, allowed: int) -> float:
    """Shuffled fingerprints and compared pairs for a partition in which ``allowed`` bits may differ."""
    if allowed < 0:
        return 0.0
    # Coefficient k: two random fingerprints agree in all bits but some k, summed over the choices of those.
    agree = np.zeros(allowed + 1)
    agree[0] = 1.0
    for bit in group:
        same = 1 - 2 * mean[bit] * (1 - mean[bit])
        agree[1:] = agree[1:] * same + agree[:-1]
        agree[0] *= same
    choices = len(list(itertools.combinations(group, allowed))) if allowed < 3 else len(group) ** 3 / 6
    return BUCKET_COST * n * choices + n * n / 2 * agree[allowed]


def allocate(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of bits, and how many may differ in each, for which the least work is expected."""
    n = max(1, n)
    mean, best, least = np.diag(both) / n, [], np.inf
    for parts in range(1, distance + 2):
        groups = group_bits(both, n, parts)
        # By the sum of the allowances plus one so far: the least work, and the allowances that reach it.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            after: dict[int, tuple[float, list[int]]] = {}
            for used, (work, chosen) in reached.items():
                for allowed in range(-1, distance - used + 1):
                    option = (work + expected_work(group, mean, n, allowed), [*chosen, allowed])
                    after[used + allowed + 1] = min(option, after.get(used + allowed + 1, (np.inf, [])))
            reached = after
        work, chosen = reached[distance + 1]
        if work < least:
            least, best = work, [(g, a) for g, a in zip(groups, chosen, strict=True) if a >= 0]
    return best


def masks(partitions: list[tuple[list[int], int]]) -> list[int]:
    """The bits that a bucket's fingerprints share, one mask for each choice of bits that may differ."""
    found = [sum(1 << b for b in set(group) - set(free)) for group, allowed in partitions for free in itertools.combinations(group, allowed)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in found]


def _tree(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of ``prints`` which hang together: each is reached once."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), at), found))
                reached.extend(found)
    return links


def links_within(groups: np.ndarray, prints: np.ndarray, distance: int, small: int = 8) -> pd.DataFrame:
    """Links between fingerprints of the same group; equal groups lie side by side."""
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    sizes = np.diff(edges)
    links = []
    in_small = np.repeat(sizes <= small, sizes)
    for shift in range(1, min(small, int(sizes.max(initial=0)))):
        a, b = prints[:-shift], prints[shift:]
        near = (groups[:-shift] == groups[shift:]) & in_small[:-shift]
        near[near] = np.bitwise_count(a[near] ^ b[near]) <= distance
        links.append((a[near], b[near]))
    for k in np.flatnonzero(sizes > small):
        links += _tree(np.unique(prints[edges[k] : edges[k + 1]]), distance)
    if not links:
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
    return pd.DataFrame({"a": a, "b": b})


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints (column ``print``) wherever a chain of near ones does."""
    n, both = bit_statistics(prints)
    shared = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).cast("long").alias("bits")) for k, m in enumerate(masks(allocate(n, both, distance)))])
    kept = prints.select("print", F.explode(shared).alias("mask"))
    bucketed = kept.select("print", F.xxhash64("mask.k", F.col("print").bitwiseAND(F.col("mask.bits"))).alias("bucket"))
    large = bucketed.groupBy("bucket").count().where(F.col("count") > 2 * BLOCK)
    large = large.select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    groups = F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)
    meeting = bucketed.join(large, "bucket", "left").select("print", F.explode(groups).alias("group"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            groups = np.concatenate([groups, batch["group"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # the last group may go on
            if whole:
                yield links_within(groups[:whole], prints[:whole], distance)
                groups, prints = groups[whole:], prints[whole:]
        if len(groups):
            yield links_within(groups, prints, distance)

    return meeting.repartition("group").sortWithinPartitions("group").mapInPandas(find, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``key``, ``print`` and ``cluster``, a fingerprint that stands for its group."""
    printed = staged(fingerprints(docs, shingle), "simhash")
    clusters = connected_components(near_links(printed.select("print").distinct(), distance))
    clusters = clusters.select(F.col("node").alias("print"), F.col("component").alias("cluster"))
    return printed.join(clusters, "print", "left").withColumn("cluster", F.coalesce("cluster", "print"))


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``, its group's smallest id."""
    found = staged(near_duplicates(docs, **options), "simhash-groups")
    least = staged(found.groupBy("cluster").agg(F.min("doc_id").alias("component_id")), "simhash-ids")
    hexadecimal = F.lpad(F.lower(F.hex("print")), 16, "0")
    return found.join(least, "cluster").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id."""
    found = near_duplicates(docs, **options)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = found.groupBy("cluster").agg(F.min_by("key", order).alias("key")).select("key")
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
