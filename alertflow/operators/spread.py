"""How far an intruder could have got inside, from the traffic that endpoints saw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.functions import net


def internal_hosts(addresses: DataFrame) -> DataFrame:
    """Addresses (column address) of single internal hosts: private, but no loopback, '::' or address of 'this network'."""
    private = net.classify_distinct(addresses, "address").filter("version is not null and is_private")
    bits = F.col("ip_bits")
    v4 = F.when(F.col("version") == 4, bits).when(bits.startswith("0" * 80 + "1" * 16), F.substring(bits, 97, 32))
    no_host = F.when(v4.isNotNull(), F.substring(v4, 1, 8).isin("00000000", "01111111")).otherwise(bits.isin("0" * 128, "0" * 127 + "1"))
    return private.filter(~no_host).select("address")


def reached_hosts(events: DataFrame, blocked: DataFrame) -> DataFrame:
    """Internal hosts that an intruder at a blocked address could have reached, and when at the earliest.

    Traffic with a blocked address, in either direction, reaches a host;
    later traffic from a reached host reaches its destination. Events at the
    same instant don't chain. Each pass extends all chains by one hop, from
    the hosts reached earlier than known before, until there are none. Passes
    are cut off by checkpoints, so spark.checkpoint.dir must be set.
    """
    sides = events.select(F.explode(F.array("source_ip", "destination_ip")).alias("address"))
    known = internal_hosts(sides).withColumn("kind", F.lit("internal")).unionByName(blocked.select("address").distinct().withColumn("kind", F.lit("blocked")))
    kinds = lambda side: known.select(F.col("address").alias(f"{side}_ip"), F.col("kind").alias(side))
    traffic = events.select("source_ip", "destination_ip", "timestamp").distinct().join(kinds("source"), "source_ip").join(
        kinds("destination"), "destination_ip").checkpoint()

    host = F.when(F.col("source") == "internal", F.col("source_ip")).otherwise(F.col("destination_ip"))
    reached = traffic.filter(F.col("source") != F.col("destination")).groupBy(host.alias("address")).agg(
        F.min("timestamp").alias("reached_at")).withColumn("direct", F.lit(True)).withColumn("news", F.lit(True)).checkpoint()
    inside = traffic.filter("source = 'internal' and destination = 'internal' and source_ip != destination_ip").select(
        F.col("source_ip").alias("address"), "destination_ip", "timestamp")
    later = F.col("timestamp") > F.col("reached_at")
    while not reached.filter("news").isEmpty():
        hops = inside.join(reached.filter("news").select("address", "reached_at"), "address").filter(later)
        found = hops.groupBy(F.col("destination_ip").alias("address")).agg(F.min("timestamp").alias("found_at"))
        earlier = F.col("reached_at").isNull() | (F.col("found_at") < F.col("reached_at"))
        reached = reached.drop("news").join(found, "address", "full_outer").select(
            "address", F.least("reached_at", "found_at").alias("reached_at"), F.coalesce("direct", F.lit(False)).alias("direct"),
            F.coalesce(F.col("found_at").isNotNull() & earlier, F.lit(False)).alias("news")).checkpoint()

    onward = inside.join(reached, "address").filter(later).groupBy("address").agg(F.count_distinct("destination_ip").alias("spread_to"))
    return reached.join(onward, "address", "left").select("address", "reached_at", "direct", F.coalesce("spread_to", F.lit(0)).alias("spread_to"))
