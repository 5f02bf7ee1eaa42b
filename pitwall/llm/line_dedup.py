"""Drop lines that many documents share (menus, headers, legal footers).

Lines are exploded, normalised and hashed; the number of distinct documents
per hash decides which lines go, and each document is put together again from
the lines that stay.  Only hashes and positions are shuffled for the counting;
a line found in a third of all documents is counted by partial aggregation and
joined through a unique key, whose skewed side adaptive execution can split.

Every row counts as one document, repeated rows included.  A null or empty text
is one empty line, which is never dropped.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import ASCII_SPACE, ascii_lower, row_key, staged

#: The digest of line deduplication over a table ``documents``, for thresholds of 10 documents and one character.
DIGEST_SQL = r"""
WITH lines AS (
  SELECT doc_id, pos, list_extract(parts, pos) AS line,
         translate(trim(list_extract(parts, pos), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, parts, unnest(range(1, len(parts) + 1)) AS pos
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
frequent AS (
  SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE f.key IS NULL), '')) AS kept_sha256
FROM lines l LEFT JOIN frequent f ON l.key = f.key
GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    key = F.btrim(line, F.lit(ASCII_SPACE))
    return F.struct(F.char_length(key).alias("n"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def mark_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns ``row`` (the input row), ``lines``, and ``dropped``: sorted positions, from 0, of lines to drop."""
    keyed = docs.select(
        row_key(F.col(id_col), F.col(text_col)).alias("key"),
        F.transform(_lines(ascii_lower(F.col(text_col))), _line_hash).alias("hashes"),
    )
    frequent = (
        keyed.select(F.explode(F.array_distinct("hashes")).alias("hash"))
        .where(F.col("hash.n") >= min_chars)
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("docs"))
        .where(F.col("docs") >= min_docs)
        .select("hash")
    )
    dropped = (
        keyed.select("key", F.posexplode("hashes").alias("pos", "hash"))
        .where(F.col("hash.n") >= min_chars)
        .join(staged(frequent, "frequent-lines"), "hash", "left_semi")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        row_key(F.col(id_col), F.col(text_col)).alias("key"),
    )
    return rows.join(dropped, "key", "left").select(
        "row", _lines(F.col("text")).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )


def _kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines between dropped ones: one slice for each gap, so the work is linear in the lines."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    gaps = F.transform(
        F.sequence(F.lit(1), F.size(dropped) + 1),
        lambda i: F.slice(lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1),
    )
    return F.when(F.size(dropped) == 0, lines).otherwise(F.flatten(gaps))


def kept_text(lines: Column, dropped: Column) -> Column:
    return F.array_join(_kept_lines(lines, dropped), "\n")


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", **options) -> DataFrame:
    """``docs`` with shared lines gone from ``text_col``; ``length_col``, where present, follows the new text.

    A document without dropped lines keeps its text as it was, null included.
    """
    marked = mark_repeated_lines(docs, text_col=text_col, **options)
    changed = F.size("dropped") > 0
    text = F.when(changed, kept_text(F.col("lines"), F.col("dropped"))).otherwise(F.col("row").getField(text_col))
    marked = marked.select("row", text.alias("text"), changed.alias("changed"))
    columns = []
    for field in docs.schema:
        value = F.col("row").getField(field.name)
        if field.name == text_col:
            value = F.col("text")
        elif field.name == length_col:
            value = F.when(F.col("changed"), F.char_length("text").cast(field.dataType)).otherwise(value)
        columns.append(value.alias(field.name))
    return marked.select(columns)


def digest(docs: DataFrame, **options) -> DataFrame:
    """One row per document: line counts and the SHA-256 of the text that stays."""
    marked = mark_repeated_lines(docs, **options)
    return marked.select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("lines"), F.col("dropped")).cast("binary"), 256).alias("kept_sha256"),
    )
