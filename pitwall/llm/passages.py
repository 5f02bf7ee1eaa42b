"""Remove passages that occur more than once, in any documents, byte for byte.

A string of ``length`` bytes that starts at two places is repeated, and all its
bytes go.  The work is that of a suffix array, kept to the places where it matters:

1. Each string has an anchor, the ``GRAM`` bytes in it whose hash is least.  Strings
   that follow each other mostly share their anchor; such a run of strings and the
   bytes that it covers are its context.  Equal strings have equal anchors at equal
   places, so that runs whose anchor occurs once need no further look.
2. Where a whole context occurs again, all its strings are repeated.
3. Other contexts with a common anchor are brought together, and their suffixes are
   sorted by merging.  Two suffixes are compared by prefix polynomial hashes: a
   binary search finds how far they agree, and the next byte decides.  Neighbours
   that agree over the whole length are checked byte by byte.

An anchor with very many different contexts, as around a line that half of all
documents share, is no single task's work: the hashes of its strings are counted by
Spark instead, which comes to the same.

Fixed-size bit sets of the anchors that matter are broadcast, so that other runs
needn't be shuffled; a bit too many costs time, not correctness.  Null and empty
texts have no bytes.  Every row counts as a document, repeated rows included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import row_key, staged

GRAM = 50

#: Bytes of a text that are worked on at once; neighbours overlap.
CHUNK = 1 << 18

#: Contexts of one anchor that a single task compares.
TOGETHER = 4000

#: Suffixes that are sorted at once.
BATCH = 1 << 18

#: Runs that a task gathers before it hands them on.
ROWS = 1 << 15

#: Bits in the set of anchors that matter, as a power of two.
SET_BITS = 24

BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """At least ``count`` powers of the base, modulo 2**64."""
    return _powers(base, max(18, count.bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of all prefixes of the bytes."""
    return np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers(BASE, len(data))[: len(data)], dtype=np.uint64)])


def hashes(prefixes: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the substrings of ``size`` bytes from each ``start``: equal for equal strings."""
    return (prefixes[start + size] - prefixes[start]) * powers(INVERSE, len(prefixes))[start]


def runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with a common anchor: ``start``, ``count``, ``before`` (start to anchor), ``gram``, ``context``."""
    for begin in range(0, len(text) - length + 1, CHUNK - length + 1):
        data = np.frombuffer(text[begin : begin + CHUNK], np.uint8).astype(np.uint64)
        prefixes = prefix_hashes(data)
        grams = hashes(prefixes, np.arange(len(data) - GRAM + 1), GRAM)
        order = grams * MIX
        order = (order ^ (order >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # The low bits hold the place, so that the leftmost of equal grams is least.
        least = (order & ~np.uint64(CHUNK - 1)) | np.arange(len(grams), dtype=np.uint64)
        width, span = length - GRAM + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        left = width - span
        anchor = np.minimum(least[: len(least) - left], least[left:]) & np.uint64(CHUNK - 1)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(start, append=len(anchor))
        anchor = anchor[start].astype(np.int64)
        whole = hashes(prefixes, start, count + length - 1)
        shape = ((anchor - start) * 4096 + count).astype(np.uint64) * MIX
        yield start + begin, count, anchor - start, grams[anchor].view(np.int64), (whole ^ shape).view(np.int64)


def _bit(gram: np.ndarray) -> np.ndarray:
    return ((gram.view(np.uint64) * MIX) >> np.uint64(64 - SET_BITS)).view(np.int64)


def _bit_set(grams: DataFrame) -> np.ndarray:
    """The anchors in ``gram``, as a bit set of fixed size."""

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bit = np.unique(_bit(batch["gram"].to_numpy()))
            yield pd.DataFrame({"word": bit >> 6, "bits": (np.uint64(1) << (bit & 63).astype(np.uint64)).view(np.int64)})

    words = grams.select("gram").mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    result = np.zeros(1 << (SET_BITS - 6), np.int64)
    result[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return result


def _in_set(words: np.ndarray, gram: np.ndarray) -> np.ndarray:
    bit = _bit(gram)
    return (words[bit >> 6] >> (bit & 63)) & 1 == 1


class Suffixes:
    """Suffixes of ``data``, compared over their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length, self.prefixes = data, length, prefix_hashes(data.astype(np.uint64))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, by binary search."""
        found, step = np.zeros(len(a), np.int64), 1 << (self.length.bit_length() - 1)
        while step:
            size = np.minimum(found + step, self.length)
            found = np.where(hashes(self.prefixes, a, size) == hashes(self.prefixes, b, size), size, found)
            step //= 2
        return found

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, zero or positive as the suffix at ``a`` comes before, equals or follows the one at ``b``."""
        result = self.data[a].astype(np.int64) - self.data[b]
        tied = np.flatnonzero(result == 0)
        a, b = a[tied], b[tied]
        common = self.common(a, b)
        at = np.minimum(common, self.length - 1)
        result[tied] = np.where(common == self.length, 0, self.data[a + at].astype(np.int64) - self.data[b + at])
        return result

    def sort(self, start: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Sort within groups by merging: ``first`` and ``size`` are the place and size of each suffix's group."""
        place, width, most = np.arange(len(start)), 1, int(size.max(initial=0))
        while width < most:
            # Each suffix goes as far into the merged run as suffixes of the other run come before it.
            run = (place - first) // width
            other = np.minimum(first + (run ^ 1) * width, first + size)
            low, high = np.zeros(len(start), np.int64), np.minimum(width, first + size - other)
            late = run & 1  # of equal suffixes, those of the earlier run come first
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                before = self.compare(start[other[active] + middle], start[active]) < late[active]
                low[active[before]] = middle[before] + 1
                high[active[~before]] = middle[~before]
            merged = first + (run & ~1) * width + (place - first) % width + low
            after = np.empty_like(start)
            after[merged] = start
            start = after
            width *= 2
        return start

    def repeated(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes that share their first ``length`` bytes with another of their group."""
        order = np.argsort(group, kind="stable")
        start, group = start[order], group[order]
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        size = np.repeat(np.diff(edges), np.diff(edges))
        first = np.repeat(edges[:-1], np.diff(edges))
        several = size > 1
        start, group, size = start[several], group[several], size[several]
        first = first[several] - np.cumsum(~several)[several]
        start = self.sort(start, first, size)
        same = np.flatnonzero((group[1:] == group[:-1]) & (self.common(start[1:], start[:-1]) == self.length))
        rows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        sure = [(rows[start[part]] == rows[start[part + 1]]).all(axis=1) for part in np.array_split(same, 1 + len(same) // 65536)]
        same = same[np.concatenate(sure)]
        return np.union1d(start[same], start[same + 1])


def compare_contexts(contexts: pd.DataFrame, length: int) -> pd.DataFrame:
    """The strings of each context that another context of its anchor holds too.

    ``repeated`` has the first and last string of each run of such strings.
    """
    data = np.frombuffer(b"".join(contexts["bytes"]), np.uint8)
    sizes, counts = contexts["bytes"].str.len().to_numpy(), contexts["count"].to_numpy()
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(contexts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal strings hold their anchor at the same place.
    number = np.unique(contexts["gram"], return_inverse=True)[1]
    group = (number[row] + 1) * length + contexts["before"].to_numpy()[row] - at
    found = Suffixes(data, length).repeated(begin[row] + at, group)
    # Strings next to each other in one context form a run; contexts are longer than their strings are many.
    first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    last = np.flatnonzero(np.diff(found, append=-2) != 1)
    row = np.searchsorted(begin, found[first], side="right") - 1
    ends = np.stack([found[first] - begin[row], found[last] - begin[row]], axis=1).astype(np.int32)
    edges = np.flatnonzero(np.diff(row, prepend=-1))
    repeated = [part.ravel() for part in np.split(ends, edges[1:])] if len(edges) else []
    chosen = contexts.iloc[row[edges]]
    return pd.DataFrame({"gram": chosen["gram"].to_numpy(), "context": chosen["context"].to_numpy(), "repeated": pd.Series(repeated, dtype=object)})


def _compare_small(contexts: DataFrame, length: int) -> DataFrame:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            kept.append(batch)
            size += len(batch)
            if size * length > BATCH:
                # The last anchor may go on in the next batch.
                rows = pd.concat(kept, ignore_index=True)
                whole = rows["gram"] != rows["gram"].iloc[-1]
                yield from _in_parts(rows[whole], length)
                kept = [rows[~whole]]
                size = len(kept[0])
        if size:
            yield from _in_parts(pd.concat(kept, ignore_index=True), length)

    return contexts.repartition("gram").sortWithinPartitions("gram").mapInPandas(compare, "gram long, context long, repeated array<int>")


def _in_parts(rows: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """Compare contexts, sorted by anchor, in parts of whole anchors that fit the hashes' powers."""
    if rows.empty:
        return
    ends = np.cumsum(rows["bytes"].str.len().to_numpy())
    edges = np.flatnonzero(np.diff(rows["gram"].to_numpy(), append=rows["gram"].iloc[-1] + 1)) + 1
    begin = 0
    while begin < len(rows):
        done = ends[begin - 1] if begin else 0
        fits = edges[(edges > begin) & (ends[edges - 1] - done <= CHUNK)]
        end = int(fits[-1]) if len(fits) else int(edges[edges > begin][0])
        yield compare_contexts(rows.iloc[begin:end], length)
        begin = end


def _count_large(contexts: DataFrame, length: int) -> DataFrame:
    """The same as ``_compare_small``, by counting each string's hash, for anchors with many contexts."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for gram, context, count, data in batch[["gram", "context", "count", "bytes"]].itertuples(index=False):
                prefixes, at = prefix_hashes(np.frombuffer(data, np.uint8).astype(np.uint64)), np.arange(count)
                yield pd.DataFrame({"gram": gram, "context": context, "at": at, "string": hashes(prefixes, at, length).view(np.int64)})

    rows = contexts.mapInPandas(strings, "gram long, context long, at int, string long")
    common = rows.groupBy("gram", "string").count().where("count > 1").select("gram", "string")
    found = rows.join(common, ["gram", "string"], "left_semi").groupBy("gram", "context").agg(F.sort_array(F.collect_set("at")).alias("at"))
    return found.select("gram", "context", F.flatten(F.transform("at", lambda x: F.array(x, x))).alias("repeated"))


def repeated_edges(docs: DataFrame, length: int = 200, together: int = TOGETHER) -> DataFrame:
    """For each document with repeated strings, its ``key`` and ``edges``: where they start and end, in turn, in bytes."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [run[3:] for text in batch["text"] for run in runs(text.encode("utf-8", "replace"), length)]
            if found:
                gram, context = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({"gram": gram, "context": context})

    texts = docs.where(F.octet_length("text") >= length).select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    grams = (
        texts.select("text").mapInPandas(anchors, "gram long, context long")
        .groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
        .where("n > 1").select("gram", (F.col("a") != F.col("b")).alias("mixed"))
    )
    grams = staged(grams, "passage-anchors")
    context = docs.sparkSession.sparkContext
    sets = context.broadcast((_bit_set(grams), _bit_set(grams.where("mixed"))))

    def gathered(batch: pd.DataFrame, parts: list[tuple[np.ndarray, ...]], held: list[bytes | None]) -> pd.DataFrame:
        row, *columns = (np.concatenate(x) for x in zip(*parts, strict=True))
        named = dict(zip(("start", "count", "before", "gram", "context"), columns, strict=True))
        owner = {c: batch[c].to_numpy()[row] for c in ("a", "b")}
        return pd.DataFrame(owner | named | {"bytes": pd.Series(held, dtype=object)})

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, mixed = sets.value
        for batch in batches:
            parts, held = [], []
            for row, text in enumerate(batch["text"]):
                data = text.encode("utf-8", "replace")
                for run in runs(data, length):
                    kept = _in_set(common, run[3])
                    start, count, before, gram, whole = (x[kept] for x in run)
                    close = _in_set(mixed, gram)
                    held += [data[s : s + n + length - 1] if look else None for s, n, look in zip(start.tolist(), count.tolist(), close.tolist(), strict=True)]
                    parts.append((np.full(len(start), row), start, count, before, gram, whole))
                if len(held) > ROWS:
                    yield gathered(batch, parts, held)
                    parts, held = [], []
            if held:
                yield gathered(batch, parts, held)

    found = staged(
        texts.select("key.*", "text").mapInPandas(candidates, "a long, b long, start long, count int, before int, gram long, context long, bytes binary"),
        "passage-runs",
    )
    same = ["gram", "context"]
    twice = found.groupBy(same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*same, F.lit(None).cast("array<int>").alias("repeated"))
    contexts = staged(found.where("bytes IS NOT NULL").select(*same, "before", "count", "bytes").dropDuplicates(same), "passage-contexts")
    kinds = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    contexts = contexts.join(kinds, "gram")
    parts = _compare_small(contexts.where(F.col("kinds") <= together).drop("kinds"), length)
    parts = parts.unionByName(_count_large(contexts.where(F.col("kinds") > together), length))
    # A context that occurs twice is repeated as a whole, whatever parts of it others share.
    verdicts = parts.unionByName(twice).groupBy(same).agg(F.bool_or(F.col("repeated").isNull()).alias("all"), F.max("repeated").alias("repeated"))
    # Read back from a table, so that a context in very many documents can be split when it is joined.
    verdicts = staged(verdicts, "passage-verdicts")
    whole = F.array(F.lit(0), F.col("count") - 1)
    spans = F.transform(
        F.when(F.col("all"), whole).otherwise(F.col("repeated")),
        lambda x, i: F.col("start") + x + F.when(i % 2 == 1, length).otherwise(0),
    )
    return (
        found.drop("bytes", "before").join(verdicts, same)
        .select(F.struct("a", "b").alias("key"), spans.alias("edges"))
        .groupBy("key").agg(F.flatten(F.collect_list("edges")).alias("edges"))
    )


def _merged(edges: np.ndarray | None) -> np.ndarray:
    """Disjoint spans, in order, from starts and ends in turn that may overlap."""
    if edges is None or not len(edges):
        return np.zeros((0, 2), np.int64)
    spans = np.asarray(edges, dtype=np.int64).reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], axis=1)


def without_spans(data: bytes, spans: np.ndarray) -> bytes:
    ends = [0, *spans.ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))


def _with_edges(docs: DataFrame, length: int, together: int) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), "text", row_key(F.col("doc_id"), F.col("text")).alias("key"))
    return rows.join(repeated_edges(docs, length, together), "key", "left")


def drop_repeated_passages(docs: DataFrame, length: int = 200, together: int = TOGETHER) -> DataFrame:
    """``docs`` without repeated passages in ``text``; characters of which only some bytes go are dropped whole."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, edges: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or e is None else without_spans(t.encode(), _merged(e)).decode("utf-8", "ignore") for t, e in zip(texts, edges, strict=True)], dtype=object)

    rows = _with_edges(docs, length, together).select("row", cut("text", "edges").alias("text"))
    return rows.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def digest(docs: DataFrame, length: int = 200, together: int = TOGETHER) -> DataFrame:
    """One row per document: its bytes, how many of them go in how many spans, and the SHA-256 of the rest."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measure(texts: pd.Series, edges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, edge in zip(texts, edges, strict=True):
            data, spans = (text or "").encode("utf-8", "replace"), _merged(edge)
            kept = without_spans(data, spans)
            rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_edges(docs, length, together).select(F.col("row.doc_id").alias("doc_id"), measure("text", "edges").alias("m")).select("doc_id", "m.*")
