"""Set operators: union of inputs whose headers drift in case, spelling and order."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def normalise_name(name: str) -> str:
    """Header normal form: trimmed, lower case, runs of spaces/underscores/dashes as one underscore."""
    return re.sub(r"[\s_\-]+", "_", name.strip().lower())


def union_drifting(frames: Sequence[DataFrame], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """UNION ALL of frames whose column names differ in case, spacing, spelling or order.

    Every name is normalised, then ``aliases`` (normalised misspelling ->
    canonical) applied, and the frames are combined by name; a column missing
    from one frame is null there.
    """
    aliases = {normalise_name(k): v for k, v in (aliases or {}).items()}
    renamed = []
    for df in frames:
        mapping = {}
        for c in df.columns:
            n = normalise_name(c)
            mapping[c] = aliases.get(n, n)
        renamed.append(df.withColumnsRenamed(mapping))
    out = renamed[0]
    for df in renamed[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
