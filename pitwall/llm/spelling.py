"""Group the spellings of a word: each word with the near words that are one edit away.

Letters are hashed to a few symbols, which makes a small alphabet.  The whole neighbourhood
of a reduced word, that is all reduced words one edit away, is then small enough to be
written out and joined with the reduced vocabulary.  What meets there is compared letter by
letter.  An edit is one inserted, deleted or replaced code point.

Reduced words are held as polynomial hashes, so a neighbour costs a few operations however
long the word is.  Neighbours that no word of the corpus has are dropped before the shuffle
by a bitmap of fixed size; where the vocabulary outgrows it, more neighbours are joined, and
the result stays the same.

Tables with a row per word are joined by sorting.  Their files may be small enough for a
broadcast, but their rows take many times that memory where a broadcast is put together.

Words are runs of Latin letters, with A to Z lower-cased and accented letters kept as they are.
Null and empty texts have no words.  Repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import ascii_lower, staged

#: A word in lower-cased text.
WORD = "[a-zÀ-ÿ]+"

#: Bits of the map of reduced words, 8 MB.
BITS = 1 << 26

#: Letters of words that are taken together.
TOGETHER = 1 << 18

#: An odd number and its inverse, modulo 2 to the 64: moves a hash by one place and back.
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, a row for each word of each text."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words that are long and frequent enough."""
    counts = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


class Alphabet:
    """Reduced words as hashes: the sum of each symbol's number times ``BASE`` to the power of its place."""

    def __init__(self, symbols: int) -> None:
        self.numbers = np.random.default_rng(1).integers(1, 1 << 63, symbols, dtype=np.uint64)

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words of one length: the numbers of their symbols, the powers, and the hashes of all beginnings."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        numbers = self.numbers[codes.astype(np.int64) * 40503 % 65521 % len(self.numbers)]
        powers = np.ones(codes.shape[1] + 1, np.uint64)
        powers[1:] = np.multiply.accumulate(np.full(codes.shape[1], BASE, np.uint64))
        begins = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
        np.cumsum(numbers * powers[:-1], axis=1, out=begins[:, 1:])
        return numbers, powers, begins

    def neighbours(self, words: list[str]) -> Iterator[np.ndarray]:
        """Hashes of the reduced words at most one edit away, in arrays with one row per word."""
        numbers, powers, begins = self.parts(words)
        whole, before, places = begins[:, -1:], begins[:, :-1], powers[:-1]
        yield whole
        yield before + (whole - begins[:, 1:]) * np.uint64(BACK)
        for symbol in self.numbers:
            yield whole + (symbol - numbers) * places
            yield begins + symbol * powers + (whole - begins) * np.uint64(BASE)


def _by_length(words: pd.Series) -> Iterator[pd.Series]:
    """``words`` in groups of one length and bounded size."""
    for length, group in words.groupby(words.str.len()):
        size = max(1, TOGETHER // max(1, length))
        for begin in range(0, len(group), size):
            yield group.iloc[begin : begin + size]


def near_words(words: DataFrame, symbols: int | None = None) -> DataFrame:
    """Each ordered pair of near words: ``word``, ``near`` and ``near_n``.  ``words`` has ``word`` and ``n``.

    A larger alphabet makes larger neighbourhoods but fewer chance hits; by default it grows
    with the fifth root of the vocabulary, so that even words of five letters spread out.
    """
    alphabet = Alphabet(symbols or max(8, round(words.count() ** 0.2)))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code = np.zeros(len(batch), np.int64)
            for group in _by_length(batch["word"].reset_index(drop=True)):
                code[group.index] = alphabet.parts(group.tolist())[2][:, -1].view(np.int64)
            yield batch.assign(code=code)

    reduced = staged(words.select("word", "n").mapInPandas(reduce, "word string, n long, code long"), "reduced-words")
    bit = F.pmod("code", F.lit(BITS))
    taken = reduced.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(code, {BITS}) % 64 as int)))").alias("bits")
    ).toArrow()  # up to a million rows, which would take far more memory as Python objects
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[taken["at"].to_numpy()] = taken["bits"].to_numpy()
    sent = words.sparkSession.sparkContext.broadcast(bitmap)

    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = sent.value.view(np.uint64)
        for batch in batches:
            for group in _by_length(batch["word"]):
                rows, codes = [], []
                for near in alphabet.neighbours(group.tolist()):
                    bit = near & np.uint64(BITS - 1)
                    row, place = np.nonzero(taken[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    rows.append(row)
                    codes.append(near[row, place])
                found = pd.DataFrame({"row": np.concatenate(rows), "code": np.concatenate(codes).view(np.int64)}).drop_duplicates()
                yield pd.DataFrame({"word": group.to_numpy()[found["row"]], "code": found["code"]})

    met = reduced.select("word").mapInPandas(generate, "word string, code long").join(
        reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "code").hint("merge"), "code"
    )
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where a word ends up by going from ``word`` to ``form`` as long as there is one.

    Each step goes twice as far as the one before.
    """
    at = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = staged(at.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if after.where("next IS NOT NULL").isEmpty():
            return after.select("word", "root")
        at = after.select("word", "root")


def group_spellings(words: DataFrame, times: int = 2, symbols: int | None = None) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for ``words`` (``word`` and ``n``).

    ``form`` is the most frequent near word (ties: the first in code-point order) if it is at
    least ``times`` as frequent, ``root`` the end of the chain of forms.
    """
    words = staged(words, "spelling-words")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    fits = -F.col("best.n") >= F.col("n") * times
    found = staged(
        words.join(best.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
            F.when(fits, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
