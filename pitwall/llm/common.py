"""Helpers shared by the corpus jobs: document columns, row keys, staged tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import new_run_folder

#: The ASCII white space characters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: A document's fold is the CRC-32 of its id, as text, modulo FOLDS; HELD_OUT is never learned from.
FOLDS, HELD_OUT = 4, 2


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation), and the
    files' size lets Catalyst choose the join strategy when it plans.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*parts: Column) -> Column:
    """A 128-bit key of a row's contents: equal rows share it, others don't."""
    return F.struct(
        F.xxhash64(*parts, F.lit(1)).alias("a"), F.xxhash64(F.lit(2), *reversed(parts)).alias("b")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; ``lower`` is faster and does the same on pure ASCII text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def held_out(doc_id: Column) -> Column:
    """True for documents kept for testing; a null id counts as not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def learnable(doc_id: Column) -> Column:
    """True for documents that a model may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS != HELD_OUT, F.lit(False))
