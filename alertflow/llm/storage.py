"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.session import run_folder

ROW = "_row"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor never causes the work
    behind them to run again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_with_keys(df: DataFrame, name: str) -> DataFrame:
    """As ``saved``, with a number in the column ``_row`` that no other row has.

    Ids may be null or repeated; this number tells rows apart, and as it is
    written once, it is the same in every later step.
    """
    return saved(df.withColumn(ROW, F.monotonically_increasing_id()), name)
