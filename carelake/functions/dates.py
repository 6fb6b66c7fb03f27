"""Strict date and timestamp parsing.

Each accepted layout is fixed width: one regular expression checks the shape,
then the numeric fields are plain substrings. Parts are assembled with
``try_make_timestamp_ntz``, which yields null for
impossible calendar values (31 February, month 13), so bad text never raises
under ANSI mode and never rolls over into a neighbouring date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout name -> (regex, {field: (1-based start, length)}). Layouts are fixed
# width, so one regular-expression check per layout guards plain substrings.
_YMD = {"y": (1, 4), "m": (6, 2), "d": (9, 2)}
_MDY = {"m": (1, 2), "d": (4, 2), "y": (7, 4)}
_DMY = {"d": (1, 2), "m": (4, 2), "y": (7, 4)}
_YMDHIS = {**_YMD, "h": (12, 2), "i": (15, 2), "s": (18, 2)}
_LAYOUTS = {
    "YYYY-MM-DD": (r"^\d{4}-\d{2}-\d{2}\z", _YMD),
    "MM/DD/YYYY": (r"^\d{2}/\d{2}/\d{4}\z", _MDY),
    "MM-DD-YYYY": (r"^\d{2}-\d{2}-\d{4}\z", _MDY),
    "DD-MM-YYYY": (r"^\d{2}-\d{2}-\d{4}\z", _DMY),
    "DD/MM/YYYY": (r"^\d{2}/\d{2}/\d{4}\z", _DMY),
    "YYYY-MM-DD HH:MM:SS": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", _YMDHIS),
    "YYYY-MM-DDTHH:MM:SS": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", _YMDHIS),
    "YYYY-MM-DDTHH:MM": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z", {**_YMD, "h": (12, 2), "i": (15, 2)}),
}

# Birth-date layouts of the demographic reports: ISO first, then month-first.
REPORT_DATE_FORMATS = ("YYYY-MM-DD", "MM/DD/YYYY", "MM-DD-YYYY", "DD-MM-YYYY", "DD/MM/YYYY")
# Layouts of the date rewrite for patient files: ISO first, then day-first.
DAY_FIRST_DATE_FORMATS = ("YYYY-MM-DD", "DD-MM-YYYY", "DD/MM/YYYY")
# Admission and discharge time layouts of patient records.
ENCOUNTER_TIME_FORMATS = ("YYYY-MM-DD HH:MM:SS", "YYYY-MM-DDTHH:MM", "YYYY-MM-DD")
# Lab collection-time layouts.
COLLECTION_TIME_FORMATS = ("YYYY-MM-DD", "YYYY-MM-DD HH:MM:SS", "YYYY-MM-DDTHH:MM:SS", "MM/DD/YYYY")


def _parse_layout(c: Column, layout: str) -> Column:
    pattern, fields = _LAYOUTS[layout]
    parts = {k: F.substring(c, pos, length).try_cast("int") for k, (pos, length) in fields.items()}
    hour = parts.get("h", F.lit(0))
    minute = parts.get("i", F.lit(0))
    second = parts.get("s", F.lit(0))
    ts = F.try_make_timestamp_ntz(
        parts["y"], parts["m"], parts["d"], hour, minute, second.cast("decimal(16,6)")
    )
    # A year of 0 and a second of 60 are not valid calendar values.
    return F.when(c.rlike(pattern), F.when((parts["y"] >= 1) & (second < 60), ts))


def parse_timestamp(c: Column, layouts) -> Column:
    """First layout in ``layouts`` that reads ``c`` as a valid time, as timestamp_ntz."""
    return F.coalesce(*[_parse_layout(c, layout) for layout in layouts])


def parse_date(c: Column, layouts=REPORT_DATE_FORMATS) -> Column:
    """First layout in ``layouts`` that reads ``c`` as a valid calendar date."""
    return F.to_date(parse_timestamp(c, layouts))


def parse_collection_time(c: Column) -> Column:
    """Lab collection time: ISO date, ISO date-time (space or 'T'), or month-first date."""
    return parse_timestamp(c, COLLECTION_TIME_FORMATS)


def format_date(d: Column) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return F.date_format(d, "yyyy-MM-dd")


def parse_event_time(c: Column) -> Column:
    """'YYYY-MM-DD', alone (midnight) or followed by a space or 'T' and HH:MM or HH:MM:SS; anything else gives null."""
    # Missing parts are added as zeros first: try_cast takes very long for text that isn't a number.
    whole = F.concat(c, F.substring(F.lit("0000-00-00 00:00:00"), F.length(c) + 1, F.lit(19)))
    parts = {k: F.substring(whole, *place).try_cast("int") for k, place in _YMDHIS.items()}
    ts = F.try_make_timestamp_ntz(parts["y"], parts["m"], parts["d"], parts["h"], parts["i"], parts["s"].cast("decimal(16,6)"))
    shape = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?\z"
    return F.when(c.rlike(shape), F.when((parts["y"] >= 1) & (parts["s"] < 60), ts))


def rewritten_date(c: Column, layouts=DAY_FIRST_DATE_FORMATS) -> Column:
    """``c`` as 'YYYY-MM-DD' text, day-first where it is ambiguous; a valid time after it is dropped, anything else gives null."""
    time = F.substring(c, F.lit(11), F.length(c))
    return F.when(time.rlike(r"^([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?\z"), format_date(parse_date(F.substring(c, 1, 10), layouts)))
