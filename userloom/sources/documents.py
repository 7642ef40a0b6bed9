"""The users document export: one JSON document per line.

An export arrives as lines with their position (``export_file``,
``line_no``), arrival time and raw text. Whole files may be delivered twice and
single lines again, so a position is one document however often it appears.

Each line is parsed once on the JVM into a VARIANT. Callers that need fields of
the document compute them *before* the de-duplication shuffle, so only the
small extracted columns cross the network, never the raw text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions.malformed import malformed_reason
from userloom.session import EVERY_FILE, dealt_out, scratch_path

POSITION = ["export_file", "line_no"]
# File splits whose line counts (some hundred bytes each) are sent to every task.
BROADCAST_SPLITS = 50_000
LINES_SCHEMA = "export_file string, line_no bigint, received_at timestamp, line string"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines stored as a table (Parquet) with columns
    export_file, line_no, received_at, line."""
    lines = spark.read.parquet(path).select("export_file", "line_no", "received_at", "line")
    return dealt_out(lines)


def _numbered_lines(files: DataFrame) -> DataFrame:
    """Whole-file text rows (with file metadata) split into numbered lines."""
    files = files.select(F.col("_metadata.file_path").alias("export_file"),
                         F.col("_metadata.file_modification_time").alias("received_at"),
                         F.regexp_replace("value", "\n$", "").alias("value"))
    return (files.select("export_file", "received_at",
                         F.posexplode(F.split("value", "\n")).alias("pos", "line"))
            .select("export_file", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    "received_at", "line"))


def read_jsonl_files(spark: SparkSession, path: str) -> DataFrame:
    """Export lines straight from JSON Lines files of any size.

    A large file is read in splits by several tasks. The lines are stored once,
    in the session's scratch folder, with their split and their order in it;
    the counts of the splits before then give each line its 1-based number in
    the file. ``received_at`` is the file's modification time. Only line feeds
    end a line, and nothing after the last one is not a line.
    """
    landed = scratch_path(spark, "landed-lines")
    (spark.read.option("lineSep", "\n").text(path)
     .select(F.col("_metadata.file_path").alias("export_file"),
             F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("place"),
             F.col("_metadata.file_modification_time").alias("received_at"),
             F.col("value").alias("line"))
     .write.parquet(landed))
    lines = spark.read.parquet(landed)
    before = (Window.partitionBy("export_file").orderBy("split")
              .rowsBetween(Window.unboundedPreceding, -1))
    splits = (lines.groupBy("export_file", "split")
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("export_file", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0))
                                               - F.col("first") + 1).alias("shift")))
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return (lines.join(splits, ["export_file", "split"])
            .select("export_file", (F.col("place") + F.col("shift")).alias("line_no"),
                    "received_at", "line"))


def stream_jsonl_files(spark: SparkSession, folder: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """The same numbered lines as ``read_jsonl_files``, as a stream of the
    JSON Lines files landing in ``folder``. Each file is read whole, so files
    of over 2 GB have to be loaded in a batch."""
    reader = spark.readStream.option("wholetext", "true").option("maxFileAge", EVERY_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return _numbered_lines(reader.format("text").load(folder))


def parsed_lines(lines: DataFrame, marked: bool = False) -> DataFrame:
    """Every input row with ``doc`` (the parsed VARIANT, null if the text does
    not start with valid JSON) and ``is_document`` (exactly one object, no
    repeated key). With ``marked``, ``doc`` is for comparing values: see
    ``jsontypes.marked``."""
    doc = J.parse(J.marked("line") if marked else "line")
    return (lines
            .withColumn("doc", doc)
            .withColumn("is_document", J.is_single_object("line", F.col("doc"))))


def documents(lines: DataFrame, strict: bool = False, **fields: Column) -> DataFrame:
    """Distinct documents with position, received_at, ``_id`` and ``fields``.

    ``fields`` are expressions over the parsed column ``doc``. They are
    evaluated on every row before the shuffle that removes repeated
    deliveries, so only these small columns cross the network, and the dedup
    has a map-side partial step, so a position delivered many times
    collapses before it is shuffled. The extracted values and the document
    test come out of the dedup as aggregates, and the test is applied after
    it: that keeps the optimizer from pushing filters on extracted values
    down to the scan, where they would parse every line a second time.

    With ``strict`` any line that is not a document fails the whole read.
    """
    parsed = parsed_lines(lines)
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("malformed export line "), F.col("export_file"), F.lit(":"),
            F.col("line_no").cast("string")))
        parsed = parsed.withColumn(
            "is_document", F.when(F.col("is_document"), F.lit(True)).otherwise(failure))
    extra = {"_id": J.string_field("doc", "_id"), **fields}
    projected = parsed.select(*POSITION, "received_at",
                              *[expr.alias(name) for name, expr in extra.items()],
                              "is_document")
    carried = [F.first(name).alias(name) for name in ["received_at", *extra]]
    return (projected.groupBy(*POSITION)
            .agg(*carried, F.max("is_document").alias("_is_document"))
            .where("_is_document").drop("_is_document"))


class ParsedExport(NamedTuple):
    """One parse of an export: its documents, and the lines that are none."""

    documents: DataFrame
    malformed: DataFrame


def parse_export(lines: DataFrame, path: str, **fields: Column) -> ParsedExport:
    """Parse an export once, for a load and its quarantine together.

    Each position is stored once at ``path``, a new folder, in one part for
    documents and one for the rest. ``documents`` has the columns that the
    function of that name gives; ``malformed`` has the position, ``received_at``
    and ``line``.
    """
    extra = {"_id": J.string_field("doc", "_id"), **fields}
    is_document = F.coalesce("is_document", F.lit(False))
    rows = parsed_lines(lines).select(
        *POSITION, "received_at", *[expr.alias(name) for name, expr in extra.items()],
        F.when(~is_document, F.col("line")).alias("_line"), is_document.alias("_is_document"))
    carried = [F.first(name).alias(name) for name in rows.columns if name not in POSITION]
    stored = rows.groupBy(*POSITION).agg(*carried)
    stored.write.partitionBy("_is_document").parquet(path)
    back = lines.sparkSession.read.schema(stored.schema).parquet(path)
    return ParsedExport(
        back.where("_is_document").drop("_line", "_is_document"),
        back.where("NOT _is_document").select(*POSITION, "received_at", F.col("_line").alias("line")))


def document_scan(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One row per distinct position whose line is a document:
    export_file, line_no, _id (top-level '_id' if a JSON string), line.

    With ``strict`` any malformed line fails the whole read; otherwise such
    lines are left to ``quarantine_malformed_lines``.
    """
    return (documents(lines, strict=strict, line=F.col("line"))
            .select("export_file", "line_no", "_id", "line"))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct position whose line is not a document, with the
    reason: blank, not_json, not_object or repeated_key (first that applies).
    """
    bad = (parsed_lines(lines)
           .where(~F.col("is_document"))
           .dropDuplicates(POSITION)
           .select("export_file", "line_no", "received_at", "line"))
    return with_reason(bad)


def with_reason(malformed: DataFrame) -> DataFrame:
    """Malformed lines with the ``reason``; only they are sent to the Python helper."""
    return malformed.withColumn(
        "reason",
        F.when(J.is_blank_line("line"), F.lit("blank")).otherwise(malformed_reason("line")))


def document_bucketed_scan(lines: DataFrame, buckets: int = 8, key: str = "_id") -> DataFrame:
    """Documents split into ``buckets`` balanced, ordered ranges of ``key``
    (a top-level string field, ``_id`` by default).

    Range partitioning samples the keys to pick boundaries, so buckets are
    balanced without a global sort; documents without the key sort first
    and land in bucket 0. The partition a row lands in is its bucket.
    """
    extra = {} if key == "_id" else {key: J.string_field("doc", key)}
    docs = documents(lines, **extra).select("export_file", "line_no", "_id", *extra)
    ranged = docs.repartitionByRange(buckets, F.col(key).asc_nulls_first())
    return ranged.withColumn("bucket", F.spark_partition_id())


def extract_fields(lines: DataFrame, fields: tuple[str, ...] = ("name", "email")) -> DataFrame:
    """Top-level ``fields`` of every document with their JSON types
    ('absent' when the key is missing) and decoded string values, as
    ``<field>_type`` and ``<field>_value``; all other keys are dropped."""
    extracted = {}
    for key in fields:
        extracted[f"{key}_type"] = J.field_type("doc", key)
        extracted[f"{key}_value"] = J.string_field("doc", key)
    return documents(lines, **extracted).select("export_file", "line_no", "_id", *extracted)


def type_guard(lines: DataFrame) -> DataFrame:
    """Documents with ``name`` and ``email`` kept only when they are JSON
    strings; any other type, null or an absent key gives null."""
    return user_documents(lines).select("export_file", "line_no", "_id", "name", "email")


def user_fields() -> dict[str, Column]:
    """Type-guarded ``name`` and ``email`` of the parsed column ``doc``."""
    return {"name": J.string_field("doc", "name"), "email": J.string_field("doc", "email")}


def user_documents(lines: DataFrame) -> DataFrame:
    """Distinct documents with type-guarded ``name`` and ``email`` plus
    position, ``received_at`` and ``_id``: the input of the document branch."""
    return documents(lines, **user_fields())


def typed_fields() -> dict[str, Column]:
    """Typed columns for the fields of the parsed user document ``doc``.

    Values are taken as they are: nothing is repaired, and an absent key, a
    wrong type or an unreadable value gives null. The password hash is left
    out, and of the avatar only its size in bytes is kept.
    """
    picture = F.try_to_binary(J.string_at("doc", "avatar", "$binary", "base64"), F.lit("base64"))
    return {
        "doc_id": J.document_id("doc"),
        **user_fields(),
        "age": J.whole_number("doc", "age"),
        "city": J.string_at("doc", "address", "city"),
        "zip": J.string_at("doc", "address", "zip"),
        "tags": J.string_list("doc", "tags"),
        "source": J.string_field("doc", "source"),
        "updated_at": J.instant(J.string_at("doc", "updated_at", "$date")),
        "avatar_bytes": F.length(picture).cast("bigint"),
    }


def typed_documents(lines: DataFrame) -> DataFrame:
    """Distinct documents with the columns of ``typed_fields``."""
    return documents(lines, **typed_fields()).drop("_id", "received_at")


def field_type_census(lines: DataFrame) -> DataFrame:
    """For each top-level key and JSON type, how many documents carry it.

    Each document's (key, type) pairs are computed before the dedup shuffle
    as a small array; the count is a partial (map-side) aggregation, so only
    distinct (key, type) pairs per task cross the network.
    """
    entries = F.map_entries(F.try_variant_get(F.col("doc"), "$", "map<string,variant>"))
    pairs = F.transform(entries, lambda e: F.struct(
        e["key"].alias("field"), J.json_type(e["value"]).alias("json_type")))
    docs = documents(lines, pairs=pairs)
    return (docs.select(F.explode("pairs").alias("p"))
            .groupBy(F.col("p.field").alias("field"), F.col("p.json_type").alias("json_type"))
            .agg(F.count(F.lit(1)).alias("documents")))
