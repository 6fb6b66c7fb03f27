"""Writing and reading files of the lake: CSV and JSON exports, raw copies, checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.landing import lines_to_columns, split_csv_fields

# ISO 8601 with microseconds and a UTC designator, e.g. 2024-01-31T08:00:00.000000Z.
ISO_UTC_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV dialect of every export: doubled quotes, white space kept, empty field for null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": ISO_UTC_TIMESTAMP,
    "timeZone": "UTC",
}


# What Spark's CSV reader takes for null: not the empty text, so that quoted empty fields stay apart from missing ones.
NO_TEXT = "\0"


class EmptyInputError(ValueError):
    """Raised when an export would write a file with no rows."""


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", fail_on_empty: bool = True) -> None:
    """Write ``df`` as headed UTF-8 CSV, columns in DataFrame order."""
    if fail_on_empty and df.isEmpty():
        raise EmptyInputError(f"refusing to write an empty CSV export to {path}")
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a CSV export back with every column as text. An empty field is null, an empty one in quotes is empty text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', multiLine="true", encoding="UTF-8",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                 enforceSchema="false", nullValue=NO_TEXT, emptyValue="")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines, one object per row; null fields are written as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def file_checksums(files: DataFrame, content: str = "content") -> DataFrame:
    """``(path, length, checksum)``: byte count and lower-case hex MD5 of every file."""
    return files.select(
        "path",
        F.octet_length(F.col(content)).cast("bigint").alias("length"),
        F.md5(F.col(content)).alias("checksum"),
    )


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as ``(path, modificationTime, length, content)`` rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def scanned_path() -> Column:
    """The file that a scanned row comes from, as :func:`read_binary_files` names it: scans URL-encode all but the plus sign."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def csv_file_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Lines of the headed CSV files under ``path``, as :func:`carelake.sources.landing.csv_lines` gives them.

    Large files are read in parts by several tasks. A first pass over the parts
    finds each file's header, whether all of it is valid UTF-8, and how many lines
    come before each part.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    # Ids rise along the lines of a part, whichever task reads it.
    lines = reader.text(path).select(
        scanned_path().alias("path"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")
    )
    parts = lines.groupBy("path", "part").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("line", "at").alias("top"), F.bool_and(F.is_valid_utf8("line")).alias("utf8")
    )
    of_file = Window.partitionBy("path")
    parts = parts.select(
        "path", "part", "first",
        F.coalesce(F.sum("n").over(of_file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min_by("top", "part").over(of_file).alias("top"),
        F.bool_and("utf8").over(of_file).alias("utf8"),
    )

    def text(c: str) -> Column:
        return F.regexp_replace(F.when(F.col("utf8"), F.col(c)).otherwise(F.decode(F.col(c).cast("binary"), "ISO-8859-1")), "\r$", "")

    numbered = lines.join(parts, ["path", "part"]).withColumn("line_number", F.col("at") - F.col("first") + F.col("before"))
    return numbered.select("path", "line_number", text("line").alias("line"), text("top").alias("top"), "utf8").where("line_number > 0 and line != ''").select(
        "path",
        "line_number",
        split_csv_fields(F.col("line")).alias("fields"),
        split_csv_fields(F.col("top")).alias("header"),
        F.when(F.col("utf8"), 0).otherwise(1).alias("encoding_fixed"),
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    columns=None,
    types: dict | None = None,
    glob: str = "*.csv",
) -> DataFrame:
    """Headed CSV files under ``path`` as rows aligned by header name, with the encoding fallback.

    Each file is decoded as UTF-8, or wholly as Latin-1 when it is not valid
    UTF-8, and its own header decides the column order, so files with
    reordered or extra columns line up. ``columns`` defaults to the sorted union
    of the header names of files that have rows. Cells are text with null tokens as null; ``types``
    maps columns to Spark types applied with ``try_cast``. A missing ``path``
    raises. Adds ``path``, ``line_number`` and ``encoding_fixed``.
    """
    lines = csv_file_lines(spark, path, glob)
    if columns is None:
        headers = lines.select("path", "header").distinct()
        columns = sorted(r["c"] for r in headers.select(F.explode("header").alias("c")).distinct().collect())
    out = lines_to_columns(lines, columns, with_encoding_flag=True)
    if types:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
    return out


def read_json_array_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Elements of JSON files under ``path`` as ``(path, element, payload, payload_kind)``.

    A file holds an array of records or one record. ``payload`` is each element's
    JSON text; ``payload_kind`` is 'object', 'other' or 'invalid' (the whole file
    does not parse). Invalid files keep one row with a null element index.
    """
    return json_elements(read_binary_files(spark, path, glob).select("path", F.decode("content", "UTF-8").alias("text")))


def json_elements(files: DataFrame) -> DataFrame:
    """:func:`read_json_array_files` for files that are rows of ``path`` and ``text``."""
    v = F.try_parse_json("text")
    kind = F.schema_of_variant(v)
    items = F.when(kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>")).when(
        v.isNotNull(), F.array(v)
    )
    parsed = files.select("path", "text", items.alias("items"))
    good = parsed.filter(F.col("items").isNotNull()).select(
        "path", F.posexplode("items").alias("element", "item")
    ).select(
        "path",
        F.col("element").cast("bigint").alias("element"),
        F.to_json("item").alias("payload"),
        F.when(F.schema_of_variant("item").startswith("OBJECT"), "object").otherwise("other").alias("payload_kind"),
    )
    bad = parsed.filter(F.col("items").isNull()).select(
        "path", F.lit(None).cast("bigint").alias("element"), F.col("text").alias("payload"), F.lit("invalid").alias("payload_kind")
    )
    return good.unionByName(bad)


def json_objects_to_columns(elements: DataFrame, payload: str = "payload", keep=("path", "element")) -> DataFrame:
    """Object payloads as one text column per key, columns in sorted key order.

    Keys are discovered with one aggregation over the data. Absent keys give null; nested values are JSON text.
    """
    objects = elements.filter(F.col("payload_kind") == "object") if "payload_kind" in elements.columns else elements
    m = F.from_json(F.col(payload), "map<string,string>")
    names = sorted(r["k"] for r in objects.select(F.explode(F.map_keys(m)).alias("k")).distinct().collect())
    kept = [c for c in keep if c in objects.columns]
    return objects.select(*kept, *[F.try_element_at(m, F.lit(k)).alias(k) for k in names])


def convert_json_to_csv(spark: SparkSession, source: str, target: str, glob: str = "*.json") -> DataFrame:
    """Write the object records of JSON files as one headed CSV table, columns in sorted key order."""
    table = json_objects_to_columns(read_json_array_files(spark, source, glob), keep=())
    write_csv(table, target)
    return table


def read_keyed_json(spark: SparkSession, path: str, value_schema: str, key: str = "key") -> DataFrame:
    """A ``{key: {fields}}`` JSON document as a lookup table: one row per key with its fields."""
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.explode(F.from_json("value", f"map<string, {value_schema}>")).alias(key, "_v"))
    return entries.select(key, "_v.*")
