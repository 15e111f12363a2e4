"""A lasting table of alert states, brought up to date with what arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.operators import enrich, intel, lifecycle, normalize, triage
from alertflow.plans.alerts import RUN_AS_OF, use_utc
from alertflow.session import run_folder
from alertflow.sources.tables import is_directory, read_table, spread

PARTS = 32


def track_alerts(spark: SparkSession, folder: str, out_root: str, as_of=RUN_AS_OF) -> DataFrame:
    """Merge a folder's alert records into the state table under ``out_root``; returns that table.

    deliveries/ keeps every distinct delivery, alert_states/ one row per alert
    id. Only ids that occur in the new records are worked out again. Records
    may come in any order and repeatedly, also after a run that failed between
    the two tables.
    """
    use_utc(spark)
    # An alert without an event time keeps none here, so that it is the same version in every run.
    parsed = normalize.parse_records(spread(read_table(spark, folder, "alert_records")), F.lit(None))
    alerts = normalize.canonical_from_parsed(parsed, keep=["received_at"])
    lookup = intel.address_intel(intel.distinct_alert_addresses(alerts), intel.intel_networks(read_table(spark, folder, "net_intel")))
    enriched = enrich.enrich_with_lookup(alerts, lookup, extra_columns=["received_at"])
    received = lifecycle.deliveries(triage.triage_rules(enriched, as_of, rank=False))
    incoming = _written(received, f"{out_root}/incoming", "overwrite")

    history = f"{out_root}/deliveries"
    known = spark.read.schema(received.schema).parquet(history) if is_directory(spark, history) else incoming.limit(0)
    delivered = _written(incoming.join(known, lifecycle.DELIVERY_KEYS, "left_anti").select(*received.columns), history, "append")
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")
    touched = incoming.select("id").distinct()
    states = lifecycle.alert_states(delivered.join(touched, "id", "left_semi")).withColumn("part", part)

    path = f"{out_root}/alert_states"
    if is_directory(spark, path):
        parts = [row.part for row in touched.select(part.alias("part")).distinct().collect()]
        others = spark.read.schema(states.schema).parquet(path).filter(F.col("part").isin(parts)).join(touched, "id", "left_anti")
        states = states.unionByName(others)
    states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    return spark.read.schema(states.schema).parquet(path).drop("part")


def _written(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def alert_lifecycle(spark, folder, as_of=RUN_AS_OF):
    """Which alerts are open or closed, how risky they are and how long closing took."""
    return track_alerts(spark, folder, run_folder(spark, "lifecycle"), as_of)
