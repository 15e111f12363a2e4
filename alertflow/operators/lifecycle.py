"""The current state of alerts that their sources send again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.operators.normalize import alert_key

# Ordered, so that the position tells which level is higher.
LEVELS = ("Low", "Medium", "High", "Critical")
DELIVERY_KEYS = ["id", "alert_key", "received_at", "closed"]


def deliveries(triaged: DataFrame) -> DataFrame:
    """What each delivery says of an alert: id, alert_key, received_at, closed and level.

    Texts that name no alert (empty, blank, 'UNKNOWN') are left out, and so are
    deliveries without a time of receipt. Equal deliveries give one row.
    """
    level = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("risk_level")).cast("int")
    named = (F.trim("id") != "") & (F.col("id") != "UNKNOWN") & F.col("received_at").isNotNull()
    return triaged.filter(named).select(
        "id", alert_key().alias("alert_key"), "received_at", (F.lower(F.trim("status")) == "closed").alias("closed"), level.alias("level")
    ).groupBy(*DELIVERY_KEYS).agg(F.max("level").alias("level"))


def alert_states(delivered: DataFrame) -> DataFrame:
    """One row per alert id from all its deliveries, in whatever order they came.

    An alert is open if a delivery of the latest time isn't closed. A closed
    one was closed at the first receipt after all that still had it open.
    """
    versions = delivered.select("id", "alert_key").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    times = delivered.groupBy("id", "received_at").agg(F.max(~F.col("closed")).alias("open"), F.max("level").alias("level"))
    ends = times.groupBy("id").agg(
        F.min("received_at").alias("first_received"), F.max(F.struct("received_at", "open", "level")).alias("last"),
        F.max(F.when(F.col("open"), F.col("received_at"))).alias("last_open"))
    closings = times.join(ends.select("id", "last_open"), "id").filter(
        F.col("last_open").isNull() | (F.col("received_at") > F.col("last_open"))).groupBy("id").agg(F.min("received_at").alias("closed_at"))
    minutes = (F.unix_micros("closed_at") - F.unix_micros("first_received")) / F.lit(60e6)
    return ends.join(versions, "id").join(closings, "id", "left").select(
        "id", "first_received", F.col("last.received_at").alias("last_received"), "versions",
        F.get(F.array(*map(F.lit, LEVELS)), F.col("last.level") - 1).alias("risk_level"), F.col("last.open").alias("is_open"),
        "closed_at", minutes.alias("minutes_to_close"))
