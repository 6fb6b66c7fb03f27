"""Record linkage: which patient rows describe one person, across sites and without relying on ids.

Two rows are linked if they share a patient id, or agree on two of four marks:
e-mail, phone, birth date and full name. Comparing rows in pairs would explode where
many of them share a mark, such as the phone of a care home. Instead, each row gets a
key for its id and for every two of its marks. The rows with one key form a star
around the least of them, and connected components join the stars into persons.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_date
from carelake.functions.text import strip_ws
from carelake.operators.graph import connect, stored


def _plain(c: Column) -> Column:
    """Without white space around it and in lower case; null if nothing is left."""
    text = F.lower(strip_ws(c))
    return F.when(text != "", text)


def identity_marks() -> list[Column]:
    """What identifies a person besides an id, as comparable text; a name needs both its parts."""
    name = F.to_json(F.array(_plain(F.col("first_name")), _plain(F.col("last_name"))))
    whole = _plain(F.col("first_name")).isNotNull() & _plain(F.col("last_name")).isNotNull()
    return [
        _plain(F.col("contact_email")),
        _plain(F.col("contact_phone")),
        parse_date(F.col("date_of_birth")).cast("string"),
        F.when(whole, name),
    ]


def link_records(rows: DataFrame, agreeing: int = 2) -> DataFrame:
    """Add ``person_id`` and ``person_rows`` to patient rows whose null tokens are null.

    ``person_id`` is the smallest patient id among a person's rows, null if none has
    one. Nulls never agree. Links chain over any number of rows, in any order of rows.
    """
    rows = stored(rows.withColumn("_node", F.monotonically_increasing_id()), "linkage_rows")
    marked = rows.select("_node", "patient_id", F.array(*identity_marks()).alias("marks"))
    keys = [F.when(F.col("patient_id").isNotNull(), F.struct(F.lit("id").alias("kind"), F.array("patient_id").alias("value")))]
    for together in combinations(range(4), agreeing):
        value = F.array(*[F.col("marks")[k] for k in together])
        kind = F.lit("".join(map(str, together)))
        keys.append(F.when(~F.exists(value, F.isnull), F.struct(kind.alias("kind"), value.alias("value"))))
    keyed = marked.select("_node", F.explode(F.array_compact(F.array(*keys))).alias("key"))

    least = keyed.groupBy("key").agg(F.min("_node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = keyed.join(least, "key").where("_node != least").select("_node", "least")
    groups = connect(links, "linkage_groups")

    placed = rows.join(groups, rows["_node"] == groups["node"], "left").withColumn("_person", F.coalesce("component", "_node")).drop("node", "component")
    persons = placed.groupBy("_person").agg(F.min("patient_id").alias("person_id"), F.count(F.lit(1)).alias("person_rows"))
    return placed.join(persons, "_person").drop("_person", "_node")
