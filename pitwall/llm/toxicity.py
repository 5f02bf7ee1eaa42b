"""Score texts for toxicity with a bag of subword embeddings.

A word counts as the character n-grams of ``ORDERS`` lengths that it holds, its
borders included, hashed to ``BUCKETS`` embeddings.  The embeddings of a passage
are averaged and a linear softmax tells whether it is toxic; both are trained
together.  A misspelt word shares most n-grams with the one it stands for.

A few insults would vanish in the average of a long text, so that texts are cut
into passages of ``PASSAGE`` words, and the worst passage gives the score.  In
training, too, a document's label goes to its worst passage.

Every whole text is scored, in the task that reads it.  Null and empty texts get
the score of an empty passage.  Repeated rows each get their result; an empty table
gives an empty one.  Without a label of each kind to learn from, all scores are next to 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import held_out, learnable

ORDERS = (3, 4, 5)
BITS = 17
BUCKETS = 1 << BITS
PASSAGE = 8

#: Bytes that are worked on at once, which bounds memory for very long texts.
CHUNK = 1 << 20


def _pieces(text: str | None) -> Iterator[bytes]:
    """The text in UTF-8, lower-cased, with single spaces, in pieces of whole passages of words."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    step = PASSAGE * (CHUNK // (8 * PASSAGE))
    for begin in range(0, max(1, len(words)), step):
        yield b" " + b" ".join(words[begin : begin + step]) + b" "


def subwords(piece: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of all n-grams, the passage of each, and the number of passages."""
    codes = np.frombuffer(piece, dtype=np.uint8).astype(np.uint64)
    spaces = np.cumsum(codes == 32)  # spaces up to here; a word's number is that of the space before it
    rolling = np.zeros(len(codes), dtype=np.uint64)
    buckets, passages = [], []
    for order in range(1, ORDERS[-1] + 1):
        rolling = rolling[: len(codes) - order + 1] * np.uint64(0x100000001B3) + codes[order - 1 :] + np.uint64(1)
        if order in ORDERS and len(rolling) > 0:
            # An n-gram may start or end with a space but not go on into the next word.
            inside = spaces[order - 2 : len(codes) - 1] == spaces[: len(rolling)]
            buckets.append(((rolling[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).view(np.int64))
            passages.append((spaces[: len(rolling)][inside] - 1) // PASSAGE)
    count = max(1, -(-(int(spaces[-1]) - 1) // PASSAGE))
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), count
    return np.concatenate(buckets), np.concatenate(passages), count


@dataclass
class ToxicityModel:
    #: What each bucket's embedding adds to the log-odds of a passage that holds nothing else.
    odds: np.ndarray
    bias: float
    #: From the log-odds of the worst passage to those of the text.
    slope: float = 1.0
    shift: float = 0.0

    def passage_log_odds(self, piece: bytes) -> np.ndarray:
        buckets, passages, count = subwords(piece)
        total = np.bincount(passages, weights=self.odds[buckets], minlength=count)
        return total / np.maximum(1, np.bincount(passages, minlength=count)) + self.bias

    def worst(self, text: str | None) -> float:
        return max(float(self.passage_log_odds(piece).max()) for piece in _pieces(text))

    def score(self, text: str | None) -> float:
        return 1 / (1 + float(np.exp(-np.clip(self.slope * self.worst(text) + self.shift, -30, 30))))

    def calibrate(self, texts: list[str], toxic: list[int]) -> None:
        """Fit ``slope`` and ``shift`` to texts that weren't trained on, by Newton's method."""
        x = np.array([[np.clip(self.worst(text), -15, 15), 1.0] for text in texts])
        fitted = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
            curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            fitted = fitted - np.linalg.solve(curvature, x.T @ (p - toxic) + 0.1 * (fitted - [1.0, 0.0]))
        if np.isfinite(fitted).all() and fitted[0] > 0:
            self.slope, self.shift = map(float, fitted)


def fit(
    texts: list[str], toxic: list[int], size: int = 16, epochs: int = 8, rate: float = 0.2, decay: float = 0.01, least: int = 5, skip: float = 0.3
) -> ToxicityModel:
    """Train embeddings and softmax together by gradient steps on each text's worst passage.

    N-grams in fewer than ``least`` texts say nothing and keep an embedding of zero.
    """
    random = np.random.default_rng(1)
    embeddings = random.normal(0, 0.01, (BUCKETS, size)).astype(np.float32)
    softmax, bias = random.normal(0, 0.3, (2, size)).astype(np.float32), np.zeros(2, np.float32)
    labels = np.array(toxic)
    bias[:] = np.log(np.bincount(labels, minlength=2) / len(labels))
    documents = []
    for text in texts:
        buckets, passages, count = subwords(next(_pieces(text)))
        order = np.argsort(passages, kind="stable")
        documents.append((buckets[order], np.searchsorted(passages[order], np.arange(count + 1))))
    known = np.zeros(BUCKETS, np.int32)
    for buckets, _ in documents:
        known[np.unique(buckets)] += 1
    known = (known >= least).astype(np.float32)[:, None]
    embeddings *= known
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(documents)):
            buckets, edges = documents[k]
            if not len(buckets):
                continue
            odds = np.concatenate([[0], np.cumsum(embeddings[buckets] @ (softmax[1] - softmax[0]), dtype=np.float64)])
            means = (odds[edges[1:]] - odds[edges[:-1]]) / np.maximum(1, np.diff(edges))
            # Leaving out passages by chance lets each of a text's insults be the worst one at times.
            at = int(np.where(random.random(len(means)) < skip, means - 1e6, means).argmax())
            chosen = buckets[edges[at] : edges[at + 1]]
            if not len(chosen):
                continue
            hidden = embeddings[chosen].mean(axis=0)
            logits = softmax @ hidden + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[k]] -= 1
            back = p @ softmax
            softmax -= step * np.outer(p, hidden)
            bias -= 0.1 * step * p
            chosen = np.unique(chosen)
            embeddings[chosen] -= step * known[chosen] * (back + decay * embeddings[chosen])
    return ToxicityModel((embeddings @ (softmax[1] - softmax[0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> ToxicityModel:
    """Fit to a random sample of at most ``max_docs`` labelled documents, long ones included, that aren't held out."""
    marked = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = marked.where(learnable(F.col("doc_id"))).orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id", "toxic").limit(max_docs)
    rows = (
        docs.select("doc_id", "text").where("text IS NOT NULL")
        .join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").limit(2 * max_docs).toPandas()
        .sort_values(["doc_id", "text"], kind="stable").sample(frac=1, random_state=1)
    )
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS), -np.inf)
    texts, toxic = list(rows["text"]), list(rows["toxic"])
    aside = len(texts) // 5
    if len(set(toxic[aside:])) < 2:
        return fit(texts, toxic)
    model = fit(texts[aside:], toxic[aside:])
    if aside:
        model.calibrate(texts[:aside], toxic[:aside])
    return model


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
