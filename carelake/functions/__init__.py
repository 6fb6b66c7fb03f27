"""Column expressions shared by the operators. Everything here is a native Spark
expression, so it stays inside whole-stage code generation."""

from carelake.functions.text import (
    NULL_TOKENS,
    PATHOGENIC_LABELS,
    dataset_name,
    is_pathogenic,
    normalize_sex,
    normalize_significance,
    null_if_token,
    source_system,
    strip_ws,
)
from carelake.functions.dates import (
    DAY_FIRST_DATE_FORMATS,
    REPORT_DATE_FORMATS,
    format_date,
    parse_collection_time,
    parse_date,
)
from carelake.functions.clinical import AGE_BANDS, AS_OF_DEFAULT, age_band, age_years, nan_to_null

__all__ = [
    "AGE_BANDS",
    "AS_OF_DEFAULT",
    "DAY_FIRST_DATE_FORMATS",
    "NULL_TOKENS",
    "PATHOGENIC_LABELS",
    "REPORT_DATE_FORMATS",
    "age_band",
    "age_years",
    "dataset_name",
    "format_date",
    "is_pathogenic",
    "nan_to_null",
    "normalize_sex",
    "normalize_significance",
    "null_if_token",
    "parse_collection_time",
    "parse_date",
    "source_system",
    "strip_ws",
]
