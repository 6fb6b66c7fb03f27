"""Text cleanup expressions: null tokens, whitespace stripping, label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in source CSV/JSON files: the default null
# tokens of common CSV readers plus the lower-case "none".
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
    "none",
)

# Normalised clinical-significance labels that count as pathogenic.
PATHOGENIC_LABELS = ("pathogenic", "likely pathogenic")

# Leading/trailing Unicode white space, as Python's str.strip() sees it: the
# Unicode White_Space property plus the ASCII file/group/record/unit separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def token_array(tokens=NULL_TOKENS) -> Column:
    """``tokens`` as one array literal, parsed by Spark in a single call."""
    return F.expr("array(" + ", ".join(_sql_string(t) for t in tokens) + ")")


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """Whole-cell, case-sensitive match against ``tokens`` becomes null; other values pass."""
    return F.when(~F.array_contains(token_array(tokens), c), c)


def normalize_sex(c: Column) -> Column:
    """'m'/'male' -> 'M', 'f'/'female' -> 'F' after stripping and lower-casing; else null."""
    s = F.lower(strip_ws(c))
    return F.when(s.isin("m", "male"), F.lit("M")).when(s.isin("f", "female"), F.lit("F"))


def normalize_significance(c: Column) -> Column:
    """Clinical significance stripped of white space and lower-cased."""
    return F.lower(strip_ws(c))


def is_pathogenic(c: Column, labels=PATHOGENIC_LABELS) -> Column:
    """True when the normalised significance is one of ``labels``; null input gives False."""
    return F.coalesce(normalize_significance(c).isin(list(labels)), F.lit(False))


def dataset_name(source_file: Column) -> Column:
    """A source file's dataset name: the path without its last extension."""
    return F.regexp_replace(source_file, r"\.[^./]*$", "")


def source_system(source_file: Column) -> Column:
    """The source system of a landed file: the path segment before the first '/'."""
    return F.substring_index(source_file, "/", 1)
