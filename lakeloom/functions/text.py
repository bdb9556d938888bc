"""Text column functions built from Spark built-ins (they stay inside generated code)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_number(c: Column | str) -> Column:
    """The first run of digits as an int (``'= 12.0'`` -> 12); null when there is none."""
    return F.regexp_extract(_col(c), r"\d+", 0).try_cast("int")


def token_count(c: Column | str, sep: str = " ") -> Column:
    """Pieces of a text split on single separators; empty text counts 1, null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.size(F.split(col, sep)))


def starts_with_letter(c: Column | str, letter: str) -> Column:
    """True when the stored first character, upper-cased, is ``letter`` upper-cased."""
    return F.upper(F.substring(_col(c), 1, 1)) == F.lit(letter.upper())


def strip_thousands(c: Column | str, sep: str = ",") -> Column:
    """Remove thousands separators before a numeric parse (``'2,499.00'`` -> ``'2499.00'``)."""
    return F.regexp_replace(_col(c), F.lit(sep), F.lit(""))


def case_insensitive(c: Column | str, collation: str = "UNICODE_CI") -> Column:
    """Text compared and grouped case-insensitively (accent-sensitive by default)."""
    return F.collate(_col(c), collation)


@F.pandas_udf(IntegerType())
def token_count_udf(texts: pd.Series) -> pd.Series:
    """Vectorised twin of :func:`token_count` (pieces split on single spaces; null stays
    null), kept to check the built-in expression; pipelines use the built-in."""
    counts = texts.map(lambda t: None if t is None else len(t.split(" ")))
    return counts.astype("Int32")
