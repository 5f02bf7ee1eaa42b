"""Tell a text's language with a sparse multinomial logistic regression.

Features are character n-grams of one to ``ORDERS`` characters, hashed to
``BUCKETS`` places and weighted by TF-IDF; document frequencies come from every
document that may be learned from.  The model is fitted to a bounded, random
sample of labelled documents by follow-the-regularised-leader with an elastic-net
penalty, which leaves most weights at zero, and a temperature fitted to documents
set aside makes its probabilities honest.

Documents are scored whole, in the tasks that read them.  A text that is null or
has no letter is ``und`` with score 0, as is every text if no language could be
learned.  Repeated rows each get their result; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import held_out, learnable

ORDERS = 3
BUCKETS = 1 << 15
UNKNOWN = "und"

#: Characters that are worked on at once, which bounds memory for very long texts.
CHUNK = 1 << 20

_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in ``text``."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    text = text.lower()
    for begin in range(0, len(text), CHUNK):
        # Chunks overlap, so that n-grams across their border count once.
        piece = text[max(0, begin - ORDERS + 1) : begin + CHUNK]
        new = min(begin, ORDERS - 1)
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
        rolling = np.zeros(len(codes), dtype=np.uint64)
        for order in range(ORDERS):
            rolling = rolling[: len(codes) - order] * np.uint64(0x100000001B3) + codes[order:] + np.uint64(order + 1)
            fresh = rolling[max(0, new - order) :]
            places = (fresh * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
            counts += np.bincount(places.view(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    #: TF-IDF weights and temperature are folded in: a row per bucket, a column per language.
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        counts = ngram_counts(text)
        logits = counts @ self.weights / max(1, counts.sum()) + self.bias
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not _LETTER.search(text):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket's n-grams occur, and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += ngram_counts(text) > 0
                n += 1
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "docs": np.concatenate([[n], found])})

    totals = docs.select("text").where("text IS NOT NULL").mapInPandas(count, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    result = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in totals.toLocalIterator():
        result[row["bucket"] + 1] = row["docs"]
    return result[1:], int(result[0])


def labelled_sample(docs: DataFrame, max_docs: int, max_per_language: int) -> pd.DataFrame:
    """A random sample of labelled documents, alike in size for each language: ``lang``, ``buckets``, ``counts``."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_docs).collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "buckets": [], "counts": []})
    each = min(max_per_language, max(1, max_docs // len(sizes)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(t) for t in batch["text"]]
            buckets = [c.nonzero()[0] for c in counts]
            yield pd.DataFrame({"lang": batch["lang"], "buckets": buckets, "counts": [c[b] for c, b in zip(counts, buckets, strict=True)]})

    picked = labelled.where(chance < F.try_element_at(share, F.col("lang"))).select("text", "lang")
    return picked.mapInPandas(features, "lang string, buckets array<int>, counts array<long>").limit(2 * max_docs).toPandas()


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 8, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01
) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last row is the bias.  Rows are (buckets, values, class)."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, x, y = rows[k]
            w = weights(at)
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[y] -= 1
            gradient = x[:, None] * p
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature at which the classes are likeliest, from a grid of 1/16 to 16."""
    best, least = 1.0, np.inf
    for temperature in 2.0 ** np.arange(-4, 4.01, 0.125):
        scaled = logits / temperature
        top = scaled.max(axis=1)
        loss = (top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(classes)), classes]).mean()
        if loss < least:
            best, least = float(temperature), loss
    return best


def train(docs: DataFrame, max_docs: int = 4000, max_per_language: int = 500) -> LanguageModel:
    """Fit to documents that aren't held out; a fifth of the sample sets the temperature.

    ``max_docs`` bounds the labelled sample, ``max_per_language`` each language's part.
    """
    docs = docs.select("doc_id", "text", "lang").where(learnable(F.col("doc_id")))
    sample = labelled_sample(docs, max_docs, max_per_language)
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    frequencies, n = document_frequencies(docs)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    rows = []
    for lang, buckets, counts in sample.sort_values(["lang"], kind="stable").itertuples(index=False):
        if len(buckets):
            x = np.asarray(counts) / np.sum(counts) * idf[buckets]
            scale = np.linalg.norm(idf) / np.sqrt(BUCKETS)
            rows.append((np.append(buckets, BUCKETS), np.append(x * 30 / scale, 1.0), languages.index(lang)))
    fold = np.random.default_rng(2).integers(0, 5, len(rows))
    weights = fit_ftrl([r for r, f in zip(rows, fold, strict=True) if f], len(languages))
    aside = [r for r, f in zip(rows, fold, strict=True) if not f]
    temperature = 1.0
    if aside:
        logits = np.array([x @ weights[at] for at, x, _ in aside])
        temperature = fit_temperature(logits, np.array([y for _, _, y in aside]))
    scale = np.linalg.norm(idf) / np.sqrt(BUCKETS)
    folded = weights[:-1] * (idf * 30 / scale / temperature)[:, None]
    return LanguageModel(languages, folded, weights[-1] / temperature)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and its probability ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text")).alias("p"))
    return scored.select("doc_id", "held_out", "p.lang_pred", "p.score")


def drop_unidentified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """``docs`` in a known language, by at least ``min_score``; a null ``lang`` is filled with the prediction."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        found = [shared.value.predict(t) for t in texts]
        return pd.Series([name if name != UNKNOWN and score >= min_score else None for name, score in found], dtype=object)

    rows = docs.select(F.struct("*").alias("row"), language(F.col("text")).alias("found")).where("found IS NOT NULL")
    value = lambda c: F.col("row").getField(c)
    return rows.select(*[(F.coalesce(value(c), F.col("found")) if c == "lang" else value(c)).alias(c) for c in docs.columns])
