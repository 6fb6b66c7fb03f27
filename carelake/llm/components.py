"""What corpus operators share: stored steps, connected components, and input columns whose names they need."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.operators.graph import connect, stored

__all__ = ["connect", "put_aside", "put_back", "stored"]


def put_aside(table: DataFrame, *names: str) -> DataFrame:
    """Rename columns of ``table`` that an operator needs the names of, until :func:`put_back`."""
    return table.withColumnsRenamed({name: f"__input_{name}" for name in names})


def put_back(table: DataFrame, *names: str) -> DataFrame:
    return table.withColumnsRenamed({f"__input_{name}": name for name in names})
