"""Column-level operators: renaming rules, conforming to a schema, flattening,
header-row removal, audit stamps and row routing."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakeloom.session import clock_column, date_column

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal", "long", "short", "byte", "integer"}
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def snake_case(name: str) -> str:
    """``raceId`` -> ``race_id``; ``Labor Force`` -> ``labor_force``; trims stray spaces."""
    name = _CAMEL_BOUNDARY.sub("_", name.strip())
    return re.sub(r"[\s\-]+", "_", name).lower()


def rename(df: DataFrame, mapping: Mapping[str, str] | None = None, rule=None) -> DataFrame:
    """Rename columns by an explicit mapping and/or a rule applied to every name."""
    names = dict(mapping or {})
    if rule is not None:
        for c in df.columns:
            names.setdefault(c, rule(c))
    return df.withColumnsRenamed({k: v for k, v in names.items() if k != v})


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target schema's columns by name, in its order, cast to its types.

    Values that do not fit become null (``try_cast``); target columns missing
    from the input are null. Names match case-insensitively.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source.dataType == field.dataType:
            cols.append(F.col(f"`{source.name}`").alias(field.name))
        else:
            text = source.dataType.simpleString() == "string"
            cols.append(safe_cast(F.col(f"`{source.name}`"), field.dataType, text).alias(field.name))
    return df.select(cols)


def safe_cast(c: Column, data_type: DataType | str, from_text: bool = True) -> Column:
    """Cast that yields null for values that do not fit; text is trimmed before parsing.

    Only plain numbers are numbers: text like ``NaN``, ``Infinity`` or ``12d`` gives null.
    """
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    if type_name == "string":
        return c.cast("string")
    if not from_text:
        return c.try_cast(type_name)
    text = F.trim(c)
    if type_name.split("(")[0] in NUMERIC_TYPES:
        return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(type_name))
    return text.try_cast(type_name)


def drop_header_rows(df: DataFrame, column: str, header_text: str | None = None) -> DataFrame:
    """Remove header lines landed as data: rows whose ``column`` equals its own name.

    The comparison is exact (``header_text`` defaults to the upper-cased column
    name). Rows with a null key are removed as well.
    """
    text = column.upper() if header_text is None else header_text
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(text)))


def add_audit(
    df: DataFrame,
    data_source: str | None = None,
    file_date: dt.date | str | None = None,
    clock: dt.datetime | str | None = None,
    ingestion_column: str = "ingestion_date",
) -> DataFrame:
    """Stamp the source name, the delivery date and the load time on every row."""
    cols: dict[str, Column] = {}
    if data_source is not None:
        cols["data_source"] = F.lit(data_source)
    if file_date is not None:
        cols["file_date"] = date_column(file_date)
    cols[ingestion_column] = clock_column(clock)
    return df.withColumns(cols)


def flatten(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Lift nested fields to top-level columns: ``{"first": "results[0].name.first"}``.

    An index into an array that is too short gives null rather than failing.
    """
    return df.select([_path_column(p).alias(name) for name, p in paths.items()])


def _path_column(path: str) -> Column:
    parts = re.split(r"\.(?![^\[]*\])", path)
    col: Column | None = None
    for part in parts:
        m = re.fullmatch(r"([^\[]+)((?:\[\d+\])*)", part)
        name, indexes = m.group(1), re.findall(r"\[(\d+)\]", m.group(2))
        col = F.col(name) if col is None else col.getField(name)
        for i in indexes:
            col = F.get(col, int(i))
    return col


def split_rows(
    df: DataFrame, conditions: Mapping[str, Column], default: str = "default"
) -> dict[str, DataFrame]:
    """Route rows to named branches; the first matching condition wins, the rest go to ``default``.

    A null condition counts as false, so such rows reach the default branch.
    """
    out: dict[str, DataFrame] = {}
    earlier: Column = F.lit(False)
    for name, cond in conditions.items():
        hit = F.coalesce(cond, F.lit(False))
        out[name] = df.where(~earlier & hit)
        earlier = earlier | hit
    out[default] = df.where(~earlier)
    return out


def routes(conditions: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first branch whose condition holds, else null (one-pass routing)."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(conditions):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr
