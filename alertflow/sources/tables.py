"""Parquet input tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow import schemas

TABLE_SCHEMAS = {
    "alert_records": schemas.ALERT_RECORD_SCHEMA,
    "net_intel": schemas.NET_INTEL_SCHEMA,
    "prior_blocks": schemas.PRIOR_BLOCKS_SCHEMA,
    "siem_pages": schemas.SIEM_PAGE_SCHEMA,
    "endpoint_lines": schemas.ENDPOINT_LINE_SCHEMA,
}

# Each micro-batch has a fixed cost of planning and writing, whatever it holds.
BATCH_BYTES = 256 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from a folder of '<name>.parquet' datasets."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the session's parallelism
    (a small table, or one stored as a single row group) over all cores
    before CPU-heavy parsing. Large inputs already have many splits and are
    returned unchanged; only the split count is looked at, no data."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def spread_rows(batch: DataFrame) -> DataFrame:
    """Spread a micro-batch whose rows lie in fewer splits than half the cores.

    A Parquet file is often a single row group, which one task reads whole
    while the file's other splits are empty. So splits with rows are counted,
    for which no column is read."""
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    filled = batch.select(F.spark_partition_id().alias("split")).distinct().count()
    return batch.repartition(parallelism) if 2 * filled < parallelism else batch


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like read_table, but an absent table reads as an empty one."""
    if not is_directory(spark, table_path(folder, name)) and not _exists(spark, table_path(folder, name)):
        return empty_table(spark, name)
    return read_table(spark, folder, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_state(spark: SparkSession, folder: str) -> tuple:
    """Name, length and change time of the files of every input table in a folder."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in TABLE_SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(found)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a stream of its files, oldest file first.

    A micro-batch takes up to BATCH_BYTES of waiting files (one file at least), so
    a backlog of many small files needs few batches. With max_files_per_trigger
    it takes that many files instead.

    A table stored as a directory of files streams that directory; a table
    stored as a single file streams its folder restricted to that file name.
    """
    path = table_path(folder, name)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(*limit).option("latestFirst", False)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
