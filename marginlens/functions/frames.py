"""Attaching the values of a one-row result to another frame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_row_values(df: DataFrame, row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row frame ``row`` added to each row.

    Each value is an uncorrelated scalar subquery: Catalyst merges the
    subqueries over the same plan into one, runs it once before the main
    query and uses the result as a value, so a global aggregate reaches every
    row without any join. ``row`` must hold at most one row (a global
    aggregate always holds exactly one); no row gives NULL values.
    """
    return df.select("*", *[row.select(c).scalar().alias(c) for c in row.columns])


def side_by_side(parts: list[DataFrame]) -> DataFrame:
    """Several one-row frames as one row holding all their columns."""
    out = parts[0]
    for p in parts[1:]:
        out = with_row_values(out, p)
    return out
