"""Readers for alert export files: JSON array files and headed CSV files.

Both read every field as text with a declared schema (no inference) and
return raw alert records for normalize.parse_records, plus a table of files
that could not be read, so one bad file never stops a job.

JSON: each file holds one array of alert objects. Keys outside the 20 known
field names are ignored. A file that is not a JSON array yields no rows; an
element that is not an object is left out and its file reported, while the
other elements are read.

CSV: files carry a header line, and different exporters order the columns
differently. Spark's CSV reader takes the header of one file and aligns all
files by position, so the files are read header-less instead and every file
is aligned by its own header: multi-line CSV files are not split, rows of a
file keep their order within its task, and the file's first row (smallest
row id) is its header. Each value is then picked by the position of its
field name in that header - all as column expressions and one join of the
per-file headers. A header is one line of any number of names; of a repeated
name the first column counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow import schemas


def _empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.RAW_ALERT_SCHEMA).withColumn("source_file", F.lit(None).cast("string"))


def _empty_failures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "source_file string, reason string, readable_records bigint")


def _missing(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error)


def read_json_alert_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(records, failed_files) for a folder of JSON array files."""
    try:
        files = spark.read.text(folder, wholetext=True)
    except Exception as error:
        if _missing(error):
            return _empty_records(spark), _empty_failures(spark)
        raise
    is_array = F.col("value").rlike(r"\A\s*\[") & F.col("value").rlike(r"\]\s*\z")
    arrays = files.select(F.input_file_name().alias("source_file"), F.when(is_array, F.from_json("value", "array<string>")).alias("_elements"))
    is_object = lambda text: F.coalesce(text.startswith("{"), F.lit(False))
    records = (
        arrays.select("source_file", F.explode(F.filter("_elements", is_object)).alias("_text"))
        .select(F.from_json("_text", schemas.RAW_ALERT_SCHEMA).alias("_alert"), "source_file")
        .select(*[F.col("_alert")[name].alias(name) for name in schemas.RAW_ALERT_FIELDS], "source_file")
    )
    # Reported files carry how many records were still readable from them.
    readable = F.when(F.col("_elements").isNull(), 0).otherwise(F.size(F.filter("_elements", is_object)))
    failures = (
        arrays.select("source_file", F.size("_elements").alias("_count"), F.col("_elements").isNull().alias("_failed"),
                      readable.cast("long").alias("readable_records"))
        .filter(F.col("_failed") | (F.col("readable_records") < F.col("_count")))
        .select("source_file", F.when(F.col("_failed"), "not a valid JSON array").otherwise("holds elements that are not objects").alias("reason"),
                "readable_records")
    )
    return records, failures


def _header_width(spark: SparkSession, folder: str) -> int:
    """The number of columns in the widest header of the folder's CSV files."""
    lines = spark.read.text(folder).filter(F.trim("value") != "").select(
        F.input_file_name().alias("source_file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("_place"),
        (F.length("value") - F.length(F.replace("value", F.lit(","))) + 1).alias("_width"))
    return lines.groupBy("source_file").agg(F.min_by("_width", "_place").alias("_width")).agg(F.max("_width")).first()[0] or 1


def read_csv_alert_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(records, failed_files) for a folder of headed CSV files, each aligned
    by its own header. An empty cell or empty string is absent (null)."""
    try:
        width = _header_width(spark, folder)
        raw = (
            spark.read.schema(", ".join(f"_c{i} string" for i in range(width)))
            .option("header", False)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder)
        )
    except Exception as error:
        if _missing(error):
            return _empty_records(spark), _empty_failures(spark)
        raise
    rows = raw.select(
        F.input_file_name().alias("source_file"),
        F.monotonically_increasing_id().alias("_row"),
        F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("_values"),
    )
    headers = rows.groupBy("source_file").agg(
        F.min("_row").alias("_header_row"), F.min_by("_values", "_row").alias("_header")
    )
    known = F.array(*[F.lit(name) for name in schemas.RAW_ALERT_FIELDS])
    headers = headers.withColumn("_usable", F.size(F.array_intersect(F.col("_header"), known)) > 0)
    data = rows.join(headers, "source_file").filter(
        (F.col("_row") != F.col("_header_row")) & F.col("_usable")
    )

    def field(name: str):
        value = F.get(F.col("_values"), F.array_position("_header", name) - 1)
        return F.when(value != "", value).alias(name)

    records = data.select(*[field(name) for name in schemas.RAW_ALERT_FIELDS], "source_file")
    failures = headers.filter(~F.col("_usable")).select(
        "source_file", F.lit("header names no known alert field").alias("reason"),
        F.lit(0).cast("long").alias("readable_records"),
    )
    return records, failures

