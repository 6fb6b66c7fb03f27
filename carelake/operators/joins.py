"""Joins that keep clashing column names apart with suffixes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def suffix_renames(left_columns, right_columns, on, suffix: str) -> dict:
    """Renames for the columns of one side that clash with the other, keys excluded."""
    keys = set([on] if isinstance(on, str) else on)
    clash = (set(left_columns) & set(right_columns)) - keys
    return {c: f"{c}{suffix}" for c in right_columns if c in clash}


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "left",
    right_suffix: str = "_y",
    left_suffix: str | None = None,
) -> DataFrame:
    """Join on ``on``; clashing non-key columns get ``right_suffix`` (and ``left_suffix`` if given)."""
    right_renames = suffix_renames(left.columns, right.columns, on, right_suffix)
    if left_suffix:
        left = left.withColumnsRenamed(suffix_renames(right.columns, left.columns, on, left_suffix))
    return left.join(right.withColumnsRenamed(right_renames), on, how)
