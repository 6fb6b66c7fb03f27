"""JSON payloads of medication logs turned into columns by key.

Each payload is parsed once as a variant, which tells valid JSON from invalid text,
objects from other values and numbers from strings, and once as text, which leaves
nested objects as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Medication keys that become their own columns, in column order.
MEDICATION_KEYS = (
    "patient_id",
    "medication_id",
    "drug",
    "dose_mg",
    "route",
    "start_date",
    "notes",
    "refills",
    "prescriber",
)


def classify_payloads(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``payload_kind``: 'object', 'other' (valid JSON, not an object) or 'invalid'."""
    v = F.try_parse_json(F.col(payload))
    kind = (
        F.when(v.isNull(), "invalid")
        .when(F.schema_of_variant(v).startswith("OBJECT"), "object")
        .otherwise("other")
    )
    return records.withColumn("payload_kind", kind)


def plain_number(text: Column) -> Column:
    """A double's text without exponent and without an empty fraction: 500.0 as 500, 1.5E-7 as 0.00000015."""
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)", 1), r"\.0$|\.", "")
    places = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    large = F.when(places >= F.length(digits) - 1, F.rpad(digits, places + 1, "0")).otherwise(
        F.concat(F.substring(digits, F.lit(1), places + 1), F.lit("."), F.substring(digits, places + 2, F.length(digits)))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(places.isNull(), F.regexp_replace(text, r"\.0$", "")).otherwise(F.concat(sign, F.when(places < 0, small).otherwise(large)))


def _shortest(text: Column, value: Column) -> Column:
    """``text`` of a JSON ``value``; a number with a fraction or an exponent in its shortest decimal form."""
    number = F.try_variant_get(value, "$", "string")
    kind = F.schema_of_variant(value)
    short = F.when(kind == "DOUBLE", plain_number(number)).when(kind.startswith("DECIMAL"), number).otherwise(text)
    return F.when(text.rlike(r"^-?\d+[.eE]"), short).otherwise(text)


def parse_medication_payloads(records: DataFrame, keys=MEDICATION_KEYS, payload: str = "payload") -> DataFrame:
    """One row per payload that is a JSON object, with one text column per key.

    Keys outside ``keys`` go to ``extra_keys`` (key -> value text). Non-object and
    invalid payloads are dropped here; ``quarantined_payloads`` returns the invalid ones.
    """
    members = F.try_variant_get(F.try_parse_json(F.col(payload)), "$", "map<string,variant>")
    texts = F.from_json(F.col(payload), "map<string,string>")
    # Inside a function, the members are parsed once and not at each use.
    texts = F.transform(F.array(members), lambda m: F.when(m.isNotNull(), F.transform_values(texts, lambda key, text: _shortest(text, F.try_element_at(m, key)))))
    passthrough = [c for c in records.columns if c != payload]
    # Exploding drops payloads that aren't objects, and keeps Spark from parsing a payload again for each key.
    parsed = records.select(*passthrough, F.explode(F.array_compact(texts)).alias("_members"))
    m = F.col("_members")
    key_list = F.array(*[F.lit(k) for k in keys])
    return parsed.select(
        *passthrough,
        *[F.try_element_at(m, F.lit(k)).alias(k) for k in keys],
        F.map_filter(m, lambda k, _v: ~F.array_contains(key_list, k)).alias("extra_keys"),
    )


def quarantined_payloads(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Rows whose payload is not valid JSON, kept whole for inspection."""
    return classify_payloads(records, payload).filter(F.col("payload_kind") == "invalid").drop("payload_kind")
