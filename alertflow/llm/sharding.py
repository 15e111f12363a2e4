"""Weighted shards by rendezvous hashing, and gapless positions inside groups.

A record's shard depends on its key and the weights alone: each shard draws a
hash-based score for the key and the best score wins. Adding a shard therefore
moves only the records that the new shard wins, and a shard's share of the
records follows its weight.

Results for unusual input: a null key is hashed like any other value, so all
rows with a null key share a shard; rows with equal keys share a shard; null
texts count as empty; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITION_BLOCKS = 512


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """Shard 0 to len(weights) - 1 for a row's key columns."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), *[F.col(k) for k in keys]), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((-F.log(uniform) / float(weight)).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_positions(df: DataFrame, group: str, order: Sequence[str], column: str,
                   blocks: int = POSITION_BLOCKS) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group can hold a large part of all rows, so it is cut into hash blocks of
    the ``order`` columns; a row's position is the size of the group's earlier
    blocks plus its place in its own block. The count table has at most
    ``blocks`` rows per group.
    """
    cut = df.withColumn("_cut", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counts = (cut.groupBy(F.col(group).alias("_group"), F.col("_cut").alias("_at")).agg(F.count(F.lit(1)).alias("_size"))
              .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size"))
    place = F.row_number().over(Window.partitionBy(group, "_cut").orderBy(*order)) - 1
    return (cut.withColumn("_place", place)
            .join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cut") == F.col("_at")))
            .withColumn(column, F.col("_before") + F.col("_place"))
            .drop("_cut", "_at", "_group", "_place", "_before"))


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], column: str = "shard") -> DataFrame:
    """All rows and columns of ``df`` with the shard of each row."""
    return df.withColumn(column, rendezvous_shard(keys, weights))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The corpus in equal shards: each document's shard, its slot there, and its shard if one more were added."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = assign_shards(sized, ["doc_id"], [1.0] * shards)
    grown = assign_shards(sharded, ["doc_id"], [1.0] * (shards + 1), "grown_shard")
    return with_positions(grown, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
