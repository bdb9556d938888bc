"""Schemas written as DDL text (``"id bigint, name struct<first: string>"``), built
without a running session so modules can declare them at import time."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE = {
    "string": StringType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "long": LongType(),
    "smallint": ShortType(),
    "double": DoubleType(),
    "float": FloatType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
}


def _split_top(text: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    return [p.strip() for p in parts if p.strip()]


def data_type(text: str) -> DataType:
    """A Spark type from its DDL name."""
    t = text.strip()
    low = t.lower()
    if low in _SIMPLE:
        return _SIMPLE[low]
    m = re.fullmatch(r"decimal\((\d+)\s*,\s*(\d+)\)", low)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    if low.startswith("array<") and low.endswith(">"):
        return ArrayType(data_type(t[6:-1]))
    if low.startswith("map<") and low.endswith(">"):
        key, value = _split_top(t[4:-1])
        return MapType(data_type(key), data_type(value))
    if low.startswith("struct<") and low.endswith(">"):
        return schema(t[7:-1])
    raise ValueError(f"unknown type {text!r}")


def schema(ddl: str) -> StructType:
    """A ``StructType`` from ``"name type, ..."`` (``name: type`` inside structs)."""
    fields = []
    for part in _split_top(ddl):
        m = re.match(r"`?([^`:\s]+)`?\s*:?\s+(.+)$", part, re.S)
        if not m:
            raise ValueError(f"bad field {part!r}")
        fields.append(StructField(m.group(1), data_type(m.group(2)), True))
    return StructType(fields)
