"""Clinical derivations: ages, age bands and NaN handling."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference date for ages, so reports do not depend on the clock.
AS_OF_DEFAULT = "2026-01-01"

# Right-closed age bands (low, high, label): an age belongs to a band when low < age <= high.
AGE_BANDS = (
    (0, 18, "0-18"),
    (18, 30, "19-30"),
    (30, 45, "31-45"),
    (45, 60, "46-60"),
    (60, 100, "60+"),
)


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")


def age_years(birth_date: Column, as_of=AS_OF_DEFAULT) -> Column:
    """Whole years as floor(days since birth / 365); negative for future birth dates."""
    return F.floor(F.datediff(_as_of_col(as_of), birth_date) / F.lit(365)).cast("bigint")


def age_band(age: Column, bands=AGE_BANDS) -> Column:
    """Label of the right-closed band holding ``age``; null outside every band."""
    expr = None
    for low, high, label in bands:
        cond = (age > low) & (age <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing: it must fail every comparison and be skipped by aggregates."""
    return F.nanvl(c, F.lit(None).cast("double"))
