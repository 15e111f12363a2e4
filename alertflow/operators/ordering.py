"""Global ranks without a single-task sort, and distributed top-k.

A window with orderBy and no partitionBy moves every row into one task. The
rank here is computed in three distributed steps instead:

1. Range-partition on the full ordering and sort within partitions. Equal keys
   always land in the same partition, and the sampled bounds balance the
   partitions even when one column value is very common.
2. Tag each row with its position (partition id and index within the sorted
   partition) and persist. The cache keeps the range partitioning (a
   checkpoint would drop it); a lost cached block is rebuilt from the same
   shuffle output, so positions only move among rows that are exact ties.
3. Count rows per partition (one number per partition reaches the driver),
   turn the counts into offsets, and take, for every group of exactly tied
   rows, the position of its first row. The range partitioning already
   clusters the tie groups, so that window adds no shuffle.

rank = offset of the partition + index of the first tied row + 1, which is
1 plus the number of rows strictly ahead, as SQL's RANK() gives.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def rank_by(df: DataFrame, order: list[Column], name: str, key_columns: list[str] | None = None,
            num_partitions: int | None = None, ties: bool = True) -> DataFrame:
    """Add a RANK()-style column `name` for the given global ordering.

    key_columns names the columns the ordering uses (defaults to the names in
    `order`); rows equal on all of them share a rank. With ties=False the
    column is a ROW_NUMBER()-style position instead (exact ties get
    consecutive positions in an unspecified order).
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if key_columns is None:
        key_columns = [_column_name(c) for c in order]
    positioned = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = (
        positioned.groupBy(F.shiftright(F.col("_pos"), _INDEX_BITS).alias("_part"))
        .count()
        .collect()
    )
    by_part = {int(row["_part"]): int(row["count"]) for row in counts}
    offsets, running = [], 0
    for part in range(max(by_part, default=-1) + 1):
        offsets.append(running)
        running += by_part.get(part, 0)
    offset_array = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array().cast("array<long>")
    first_pos = F.min("_pos").over(Window.partitionBy(*key_columns)) if ties else F.col("_pos")
    part_id = F.shiftright(first_pos, _INDEX_BITS)
    local_index = first_pos.bitwiseAND(F.lit(_INDEX_MASK))
    rank = F.coalesce(F.get(offset_array, part_id.cast("int")), F.lit(0).cast("long")) + local_index + 1
    return positioned.withColumn(name, rank.cast("long")).drop("_pos")


def _column_name(sort_order: Column) -> str:
    """Name of the column a simple sort order refers to, e.g. desc('x') -> 'x'."""
    text = str(sort_order)
    inner = text[text.index("'") + 1:text.rindex("'")]
    for suffix in (" ASC NULLS FIRST", " DESC NULLS LAST", " ASC NULLS LAST", " DESC NULLS FIRST", " ASC", " DESC"):
        if inner.endswith(suffix):
            inner = inner[: -len(suffix)]
            break
    return inner.strip("`")


def top_k_with_ties(df: DataFrame, order: list[Column], key_columns: list[str], k: int, name: str) -> DataFrame:
    """Rows ranked at most k in the ordering (ties at the cut kept), with rank.

    Spark keeps the best k of each task before it ranks what is left, in one
    pass over the input. It does so up to a threshold set in the session;
    beyond it, the distributed rank is used, with the same result.
    """
    if k > int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")):
        return rank_by(df, order, name, key_columns).filter(F.col(name) <= k)
    ranked = df.withColumn(name, F.rank().over(Window.orderBy(*order))).filter(F.col(name) <= k)
    return ranked.withColumn(name, F.col(name).cast("long"))
