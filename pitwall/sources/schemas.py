"""Schemas written as compact column lists, usable before a session exists.

``schema("id BIGINT, name STRUCT<first: STRING, last: STRING>")`` builds the
``StructType``; only the handful of types the datasets use are accepted.
"""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "BINARY": T.BinaryType(),
}


def _split_top(text: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def _type(text: str) -> T.DataType:
    text = text.strip()
    upper = text.upper()
    if upper.startswith("STRUCT<") and upper.endswith(">"):
        inner = text[text.index("<") + 1 : -1]
        fields = []
        for part in _split_top(inner):
            name, dtype = part.split(":", 1)
            fields.append(T.StructField(name.strip(), _type(dtype)))
        return T.StructType(fields)
    if upper.startswith("DECIMAL("):
        p, s = upper[len("DECIMAL(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[upper]


def schema(columns: str) -> T.StructType:
    """Parse ``"name TYPE, ..."`` into a ``StructType`` of nullable fields."""
    fields = []
    for part in _split_top(columns):
        name, dtype = part.split(None, 1)
        fields.append(T.StructField(name.strip("`"), _type(dtype)))
    return T.StructType(fields)
