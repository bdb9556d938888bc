"""Map and JSON column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_keys(m: Column | str, keys: Column | Sequence[str]) -> Column:
    """Keep the map entries whose key is listed (a list, or an array column per row)."""
    col = F.col(m) if isinstance(m, str) else m
    wanted = keys if isinstance(keys, Column) else F.array(*[F.lit(k) for k in keys])
    return F.map_filter(col, lambda k, v: F.array_contains(wanted, k))


def split_list(c: Column | str, sep: str = " ") -> Column:
    """A space-separated list as an array, ignoring empty pieces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(F.trim(col), sep), lambda x: x != F.lit(""))


def to_json_row(*cols: Column | str) -> Column:
    """The given columns as one JSON object text."""
    return F.to_json(F.struct(*cols))
