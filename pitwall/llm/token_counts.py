"""Count the tokens that a byte-level tokenizer makes of each document, without encoding the documents.

Such a tokenizer first cuts a text into pre-tokens (words with the space before them,
numbers, punctuation, white space) and never joins tokens across them.  So each distinct
pre-token of the corpus is encoded once, and a document's tokens are the sum over its
pre-tokens of how often they occur times how many tokens they make.

Frequent pre-tokens are in many documents and would be hot join keys.  Those that a sample of
documents shows, ``KNOWN`` at most, are sent to all tasks and summed where the text is read.
All others are counted and joined, whatever the sample missed.

Special tokens written out in a text count as one token each, as the tokenizer has it.
Null and empty texts have no bytes and no tokens.  Repeated rows and null ids are counted
row by row; other columns are left aside.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.common import staged

#: How a byte-level tokenizer cuts a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents looked at for frequent pre-tokens, and the most of these that are sent to all tasks.
SAMPLE, KNOWN = 10_000, 200_000


#: Hardly any characters are known from here on; all of them count as recent.
BEYOND = 0x40000


@lru_cache
def recent_characters() -> str:
    """A character class of the letters, digits and free places that Unicode 3.2 didn't know.

    The pattern's library and the tokenizer may know different versions of Unicode and
    differ on these characters, so texts with one are cut by the tokenizer itself.
    """
    doubtful, old = regex.compile(r"[\p{L}\p{N}\p{Cn}]"), unicodedata.ucd_3_2_0
    ranges: list[list[int]] = []
    for code in range(BEYOND):
        if old.category(chr(code)) == "Cn" and doubtful.match(chr(code)):
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    ranges.append([BEYOND, sys.maxunicode])
    return "[" + "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in ranges) + "]"


class Cutter:
    """Cuts texts into the pre-tokens of a tokenizer."""

    def __init__(self, tokenizer: str, recent: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = sorted((t["content"] for t in json.loads(tokenizer)["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pattern, self.beyond, self.recent = regex.compile(PRE_TOKEN), re.compile("[^\0-Ƞ]"), regex.compile(recent)

    def cut(self, text: str) -> tuple[Counter[str], int]:
        """How often each pre-token occurs, and the number of special tokens."""
        parts = self.special.split(text) if self.special else [text]
        found: Counter[str] = Counter()
        for part in parts:
            if self.beyond.search(part) and self.recent.search(part):
                cuts = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
                found.update(part[begin:end] for _, (begin, end) in cuts)
            else:
                found.update(self.pattern.findall(part))
        return found, len(parts) - 1

    def tokens(self, piece: str) -> int:
        return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def _cutter(tokenizer: str, recent: str) -> Cutter:
    return Cutter(tokenizer, recent)


def load_tokenizer(path: str) -> str:
    """The tokenizer file's text, once it is known to cut texts as described above."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text = tokenizer.to_str()
    parts = json.loads(text)
    cut = parts["pre_tokenizer"] or {}
    plain = all(not t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    if cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or parts["normalizer"] or not plain:
        raise ValueError(f"{path} isn't a byte-level tokenizer that takes texts as they are")
    return text


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def _encoded(pieces: DataFrame, tokenizer: str, recent: str) -> DataFrame:
    """``piece`` and the number of its ``tokens``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _cutter(tokenizer, recent)
        for batch in batches:
            tokens = pa.array([cutter.tokens(piece) for piece in batch.column("piece").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("piece"), tokens], ["piece", "tokens"])

    return pieces.select("piece").mapInArrow(encode, "piece string, tokens long")


def frequent_pieces(docs: DataFrame, tokenizer: str, sample: int = SAMPLE, most: int = KNOWN) -> dict[str, int]:
    """The tokens of the pre-tokens that more than one of about ``sample`` documents have, at most ``most`` of them."""
    recent = recent_characters()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _cutter(tokenizer, recent)
        for batch in batches:
            held: Counter[str] = Counter()
            for text in _texts(batch):
                held.update(cutter.cut(text)[0].keys())
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["piece", "docs"])

    some = docs.select("text").sample(min(1.0, sample / max(1, docs.count())), seed=1)
    pieces = some.mapInArrow(distinct, "piece string, docs long").groupBy("piece").agg(F.sum("docs").alias("docs"))
    chosen = pieces.where("docs > 1").orderBy(F.desc("docs"), "piece").limit(most)
    return {r["piece"]: r["tokens"] for r in _encoded(chosen, tokenizer, recent).collect()}


def count_tokens(docs: DataFrame, tokenizer: str, known: dict[str, int] | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs``.

    ``tokenizer`` is from ``load_tokenizer``; ``known`` from ``frequent_pieces``, where it isn't given.
    """
    known = frequent_pieces(docs, tokenizer) if known is None else known
    recent, id_type = recent_characters(), docs.schema["doc_id"].dataType
    names = ["row", "doc_id", "n_bytes", "piece", "n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the tokens of known pre-tokens, then a row per document and other pre-token."""
        cutter = _cutter(tokenizer, recent)
        for batch in batches:
            totals, sizes, rows, words, counts = [], [], [], [], []
            for row, text in zip(batch.column("row").to_pylist(), _texts(batch), strict=True):
                found, total = cutter.cut(text)
                for piece, count in found.items():
                    tokens = known.get(piece)
                    if tokens is None:
                        rows.append(row)
                        words.append(piece)
                        counts.append(count)
                    else:
                        total += tokens * count
                totals.append(total)
                sizes.append(len(text.encode()))
            ids, none = batch.column("doc_id"), pa.nulls(len(totals), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids, pa.array(sizes, pa.int64()), none, pa.array(totals, pa.int64())], names)
            absent = [pa.nulls(len(rows), ids.type), pa.nulls(len(rows), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *absent, pa.array(words, pa.string()), pa.array(counts, pa.int64())], names)

    # The numbers of the rows are settled once this is written.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = staged(numbered.mapInArrow(read, f"row long, doc_id {id_type.simpleString()}, n_bytes long, piece string, n long"), "token-counts")
    others = found.where("piece IS NOT NULL").select("row", "piece", "n")
    tokens = _encoded(others.select("piece").distinct(), tokenizer, recent)
    more = others.join(tokens, "piece").groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("more"))
    whole = found.where("piece IS NULL").join(more, "row", "left")
    return whole.select("doc_id", "n_bytes", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
