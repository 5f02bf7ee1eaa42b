"""Score documents by masked pseudo-likelihood.

A text's score is the sum, over all its words, of the log-probability of the word
given ``REACH`` words on either side.  That is the word's share of the corpus, times
how much likelier the words around make it:

    P(word | around) = share(word) * exp(fit(word, around)) / Z(around)

Shares come from a table of all words' counts, which is joined to the texts' words.
The fit is the product of two vectors that a small network makes, one of the words
around and one of the word itself.  Words have no list of their own there: each adds
up rows of a fixed table that its hash selects, so that any number of words differ.
``Z`` makes the probabilities sum to 1.  It is the mean of ``exp(fit)`` over the
corpus, estimated from ``ANCHORS`` words, frequent ones with their true shares.

The network is trained in all tasks at once to tell each word of every document from
other words of the texts.  Each round takes its part of the words, drawn at random, so
that all rounds together go through the whole corpus.  After each round, the tasks' rows
are averaged, weighted by how often each was used.

Words are what stands between ASCII white space, A to Z lower-cased.  A null or
empty text has no words and a log-probability of 0.  Repeated rows each get their
result; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import ascii_lower, staged

REACH = 2
HIDDEN = 32

#: Rows of the network's table for each use of a word: at one of the places around, or as one of ``PARTS`` of its own vector.
ROWS_BITS = 12
PARTS = 3
USES = 2 * REACH + PARTS
#: Stands for a place before or after the text; never predicted.
EDGE = 0

#: Words from which the probabilities' sum is estimated.
ANCHORS = 128

#: Words with at least this part of all occurrences are broadcast with their counts; there can't be more of them than this.
COMMON = 1 << 16

#: Words that are worked on at once, which bounds memory for long texts.
BLOCK = 1 << 12

#: Rows of the network's table that are averaged together.
SLICE = 128


def encode(docs: DataFrame) -> DataFrame:
    """A written table of ``row``, ``doc_id`` and ``words``, each text's words by their hash, for the passes that follow."""
    split = F.filter(F.split(ascii_lower(F.coalesce("text", F.lit(""))), "[ \\t\\n\\x0b\\f\\r]+"), lambda w: w != "")
    words = F.transform(split, lambda w: F.xxhash64(w))
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words")), "lm-words")


def count_words(encoded: DataFrame) -> DataFrame:
    """A written table of every ``word`` of the corpus and how often it occurs, ``n``."""
    return staged(encoded.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "lm-counts")


def anchors(counts: DataFrame, size: int = ANCHORS) -> tuple[np.ndarray, np.ndarray]:
    """Words that stand for the whole corpus, and the share that each stands for.

    This is priority sampling: words whose count is above a threshold are all taken,
    with their own counts; others by chance, each for as many occurrences as the threshold.
    """
    chance = (F.pmod(F.xxhash64("word", F.lit("anchor")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    first = counts.withColumn("priority", F.col("n") / chance).orderBy(F.desc("priority"), "word").limit(size + 1).toPandas()
    threshold = first["priority"].iloc[size] if len(first) > size else 0.0
    weight = np.maximum(first["n"].to_numpy(dtype=float), threshold)[:size]
    return first["word"].to_numpy(dtype=np.int64)[:size], (weight / max(1.0, weight.sum())).astype(np.float32)


def rows_of(words: np.ndarray, use: int) -> np.ndarray:
    """The row of the network's table for each word in this use."""
    mixed = words.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * use & (1 << 64) - 1)
    return (mixed >> np.uint64(64 - ROWS_BITS)).view(np.int64) + (use << ROWS_BITS)


class Network:
    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def initial(cls, seed: int = 1) -> Network:
        table = np.random.default_rng(seed).normal(0, 0.1, (USES << ROWS_BITS, HIDDEN)).astype(np.float32)
        table[2 * REACH << ROWS_BITS :] *= 0.1
        return cls(table)

    def _sum(self, rows: list[np.ndarray]) -> np.ndarray:
        total = self.table[rows[0]]
        for other in rows[1:]:
            total += self.table[other]
        return total

    def around(self, rows: list[np.ndarray]) -> np.ndarray:
        """Vectors of the words around; the first cell is always 1, so that a word's own vector can hold a constant."""
        total = self._sum(rows)
        np.tanh(total, out=total)
        total[:, 0] = 1
        return total

    def own(self, rows: list[np.ndarray]) -> np.ndarray:
        return self._sum(rows)


def around_rows(row: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each place of the window, the table's rows of the words there; ``row`` has ``REACH`` edges on both sides."""
    places = [k for k in range(2 * REACH + 1) if k != REACH]
    return [rows_of(row[at + k], use) for use, k in enumerate(places)]


def own_rows(words: np.ndarray) -> list[np.ndarray]:
    return [rows_of(words, 2 * REACH + part) for part in range(PARTS)]


def _with_edges(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in a row with edges between them, and where the words are, less ``REACH``."""
    edge = np.full(REACH, EDGE)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    row = np.concatenate([edge, *[x for t in texts for x in (t, edge)]])
    return row, np.arange(sizes.sum()) + REACH * np.repeat(np.arange(len(sizes)), sizes)


class Trainer:
    """Gradient steps with a rate for each weight that falls with what it has seen (Adagrad)."""

    def __init__(self, start: Network, rate: float = 0.1) -> None:
        self.net, self.rate = Network(start.table.copy()), rate
        self.seen = np.ones_like(self.net.table)
        self.used = np.zeros(len(self.net.table), np.float32)

    def step(self, around: list[np.ndarray], target: np.ndarray, others: np.ndarray) -> None:
        """Make the ``target`` words fit what is around them better than ``others``, drawn from the texts."""
        own, other = own_rows(target), own_rows(others)
        hidden, vector, against = self.net.around(around), self.net.own(own), self.net.own(other)
        p = hidden @ against.T
        np.exp(p, out=p)
        fit = np.exp(np.einsum("ij,ij->i", hidden, vector))
        total = fit + p.sum(axis=1)
        p /= total[:, None]
        missing = (fit / total - 1)[:, None]
        back = (missing * vector + p @ against) * (1 - hidden * hidden)
        self._move([(around, back), (own, missing * hidden), (other, p.T @ hidden)])

    def _move(self, parts: list[tuple[list[np.ndarray], np.ndarray]]) -> None:
        """Change the table; each part has lists of rows that share their gradients."""
        begins = np.cumsum([0] + [len(gradient) for _, gradient in parts])
        places = np.concatenate([np.arange(b, b + len(g)) for b, (lists, g) in zip(begins, parts, strict=False) for _ in lists])
        rows = np.concatenate([x for lists, _ in parts for x in lists])
        # Numbers of 16 bits, which hold any row, are sorted several times faster.
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        gradient = np.add.reduceat(np.concatenate([g for _, g in parts])[places[order]], first, axis=0)
        rows = rows[first]
        self.used[rows] += np.diff(first, append=len(order))
        seen = self.seen[rows] + gradient * gradient
        self.seen[rows] = seen
        # Bounded weights keep the fit in the range of float32's exp.
        self.net.table[rows] = np.clip(self.net.table[rows] - self.rate * gradient / np.sqrt(seen), -0.8, 0.8)


def _averaged(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The mean of each slice of the table over all tasks; a slice's parts are all here, and are added up as they come."""
    sums: dict[int, np.ndarray] = {}
    for batch in parts:
        for place, data in zip(batch["slice"], batch["data"], strict=True):
            sums[place] = sums.get(place, 0) + np.frombuffer(data, np.float32).reshape(SLICE, HIDDEN + 1).astype(float)
    means = [(x[:, :-1] / np.maximum(x[:, -1:], 1)).astype(np.float32).tobytes() + (x[:, -1] > 0).tobytes() for x in sums.values()]
    yield pd.DataFrame({"slice": pd.Series(list(sums), dtype="int32"), "data": pd.Series(means, dtype=object)})


def in_turn(drawn: np.ndarray, turn: int, masked: float) -> np.ndarray:
    """Which words a round takes, by a number from 0 to 1 drawn for each: ``masked`` of them, those after the last round's."""
    return (drawn - turn * masked) % 1 < masked


def train(encoded: DataFrame, rounds: int = 2, masked: float | None = None, step: int = 1024) -> Network:
    """Train on ``masked`` of the words of every document in each round; by default, on every word once in all rounds."""
    context = encoded.sparkSession.sparkContext
    masked = masked or 1 / rounds
    net = Network.initial()
    for turn in range(rounds):
        start = context.broadcast(net.table)

        def learn(batches: Iterator[pd.DataFrame], turn: int = turn, start=start) -> Iterator[pd.DataFrame]:
            trainer, random = Trainer(Network(start.value)), np.random.default_rng(turn)
            for batch in batches:
                row, every = _with_edges(list(batch["words"]))
                # The same numbers in every round, whichever task has the rows.
                drawn = np.random.default_rng(len(every)).random(len(every))
                at = random.permutation(every[in_turn(drawn, turn, masked)])
                for begin in range(0, len(at), step):
                    part = at[begin : begin + step]
                    others = every[random.integers(0, len(every), ANCHORS)]
                    trainer.step(around_rows(row, part), row[part + REACH], row[others + REACH])
            used = trainer.used[:, None]
            slices = np.hstack([trainer.net.table * used, used]).reshape(-1, SLICE * (HIDDEN + 1))
            kept = np.flatnonzero(used.reshape(-1, SLICE).any(axis=1))
            yield pd.DataFrame({"slice": kept.astype(np.int32), "data": pd.Series([slices[k].tobytes() for k in kept], dtype=object)})

        parts = encoded.select("words").mapInPandas(learn, "slice int, data binary")
        table = net.table.copy()
        for place, data in parts.repartition("slice").mapInPandas(_averaged, "slice int, data binary").toPandas().itertuples(index=False):
            mean = np.frombuffer(data[:-SLICE], np.float32).reshape(SLICE, HIDDEN)
            used = np.frombuffer(data[-SLICE:], bool)
            table[place * SLICE : (place + 1) * SLICE][used] = mean[used]
        net = Network(table)
    return net


def _shares(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row`` with words, the sum of the logarithms of their shares of the corpus."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = encoded.select("row", F.explode("words").alias("word"))
    # Only words that are no great part of the corpus are shuffled, so that none burdens a single task.
    common = F.broadcast(counts.where(F.col("n") * COMMON >= total))
    found = words.join(common, "word").unionByName(words.join(common, "word", "left_anti").join(counts.where(F.col("n") * COMMON < total), "word"))
    return found.groupBy("row").agg(F.sum(F.log(F.col("n") / F.lit(float(total)))).alias("shares"))


def score(encoded: DataFrame, counts: DataFrame, network: Network) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_prob`` and ``mean_log_prob`` (null without words)."""
    words, shares = anchors(counts)
    known = encoded.sparkSession.sparkContext.broadcast((network.table, network.own(own_rows(words)).T.copy(), shares))

    @F.pandas_udf("double")
    def fit(texts: pd.Series) -> pd.Series:
        table, against, shares = known.value
        net = Network(table)
        sizes = np.array([len(x) for x in texts])
        row, at = _with_edges(list(texts))
        each = np.zeros(len(at))
        for begin in range(0, len(at), BLOCK):
            part = at[begin : begin + BLOCK]
            hidden = net.around(around_rows(row, part))
            others = hidden @ against
            np.exp(others, out=others)
            each[begin : begin + BLOCK] = (hidden * net.own(own_rows(row[part + REACH]))).sum(axis=1) - np.log(others @ shares)
        return pd.Series(np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=each, minlength=len(sizes)))

    scored = encoded.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), fit("words").alias("fit"))
    log_prob = F.col("fit") + F.coalesce("shares", F.lit(0.0))
    found = scored.join(_shares(encoded, counts), "row", "left").select("doc_id", "n_words", log_prob.alias("log_prob"))
    return found.withColumn("mean_log_prob", F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words")))
