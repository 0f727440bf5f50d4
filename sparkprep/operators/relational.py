"""Projections, filters and joins.

Joins name no algorithm: Spark picks broadcast or sort-merge from table statistics and adaptive execution
revises the choice at run time (switching to a broadcast when a side turns out small, splitting skewed keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.util import as_column


def project(df: DataFrame, *cols, **aliases) -> DataFrame:
    """Select and reorder columns; keyword arguments alias a source column (``new=old``)."""
    return df.select(*cols, *[as_column(src).alias(new) for new, src in aliases.items()])


def project_sql(df: DataFrame, *exprs: str) -> DataFrame:
    """Project and rename with SQL expressions such as ``"category AS Topic"``."""
    return df.selectExpr(*exprs)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns, or replace existing ones in place (keeping their position)."""
    return df.withColumns(exprs)


def where(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows for which every predicate is true; a null predicate drops the row."""
    return df.filter(reduce(lambda a, b: a & b, predicates))


def where_in(df: DataFrame, col: str, values) -> DataFrame:
    """Keep rows whose whole value equals one of ``values`` (case-sensitive; null never matches)."""
    return df.filter(F.col(col).isin(list(values)))


def where_contains_text(df: DataFrame, col: str, *needles: str) -> DataFrame:
    """Keep rows whose text contains any needle as a case-sensitive substring."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(col).contains(n) for n in needles]))


def where_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows where a Java regex matches anywhere in the value (case-sensitive)."""
    return df.filter(F.col(col).rlike(pattern))


def where_between(df: DataFrame, col, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``, both ends inclusive."""
    return df.filter(as_column(col).between(lo, hi))


def where_present(df: DataFrame, col) -> DataFrame:
    """Keep rows where the column (or expression) is not null."""
    return df.filter(as_column(col).isNotNull())


def where_contains(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose array holds an element exactly equal to ``value``."""
    return df.filter(F.array_contains(F.col(col), value))


def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join on shared column names (keys appear once, first) or on a join condition (both keys kept).

    Keys compare exactly: no trimming or case folding, and a null key never matches.  Repeated keys on either
    side multiply rows.
    """
    return left.join(right, on, how)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller); no ordering is implied."""
    return df.limit(n)


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """First ``k`` rows of a sort, computed as a per-partition top-k merged once (no full sort)."""
    return df.orderBy(*order).limit(k)
