"""Array, struct and map access that never raises on missing data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.util import as_column


def element(col, index: int) -> Column:
    """Zero-based array element; null for a null array or an index past the end (never an error)."""
    return F.get(as_column(col), index)


def join_parts(*cols, sep: str = " ", skip_nulls: bool = False) -> Column:
    """Join columns with ``sep``: null if any part is null, or skipping null parts with ``skip_nulls``."""
    parts = [as_column(c) for c in cols]
    if skip_nulls:
        return F.concat_ws(sep, *parts)
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def map_elements(col, fn) -> Column:
    """Apply ``fn`` (Column -> Column) to every element, keeping order and length."""
    return F.transform(as_column(col), fn)


def count_present(col) -> Column:
    """Number of non-null elements; a null array counts 0 (whatever the session's sizeOfNull setting)."""
    c = as_column(col)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(F.filter(c, lambda x: x.isNotNull())))


def size_or_null(col) -> Column:
    """Array length counting null elements; null for a null array whatever the session's sizeOfNull setting."""
    c = as_column(col)
    return F.when(c.isNotNull(), F.size(c))


def split_list(col, sep: str = ",") -> Column:
    """Split delimited text into distinct trimmed, non-empty pieces (first occurrence order)."""
    pieces = F.transform(F.split(as_column(col), sep), lambda x: F.trim(x))
    return F.array_distinct(F.array_remove(pieces, ""))
