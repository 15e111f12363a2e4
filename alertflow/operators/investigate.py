"""What analysts ask once alerts are scored: bursts of activity, spikes, what the
feeds saw of a source, contacts with blocked addresses, and alerts that a newer
feed judges differently."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertflow import schemas
from alertflow.functions import net
from alertflow.operators import enrich, intel, triage
from alertflow.operators.normalize import as_timestamp


def _merged(lists: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))


def alert_sessions(scored: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each source's distinct alerts in bursts; more than ``gap_minutes`` without an alert end one.

    Alerts of a source in the same clock slot of that length always belong
    together. So alerts are first added up by source and slot, on the map side
    too, and only slots are put in order: a source has no more of them than the
    time span holds, however many alerts it sends.
    """
    gap = int(gap_minutes * 60_000_000)
    micros = F.unix_micros("timestamp")
    slot = micros - F.pmod(micros, F.lit(max(gap, 1)))
    slots = scored.dropDuplicates(schemas.CANONICAL_COLUMNS).groupBy("source_ip", slot.alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("risk_level") == "High").alias("high_alerts"), F.max("risk_score").alias("max_risk_score"),
        F.collect_set("event_type").alias("event_types"), F.array_distinct(F.flatten(F.collect_set("mitre_tags"))).alias("techniques"))
    in_order = Window.partitionBy("source_ip").orderBy("slot")
    opens = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > gap, F.lit(True))
    return (
        slots.withColumn("opens", opens.cast("long")).withColumn("session", F.sum("opens").over(in_order))
        .groupBy("source_ip", "session").agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("alerts").alias("alerts"),
            F.sum("high_alerts").alias("high_alerts"), F.max("max_risk_score").cast("double").alias("max_risk_score"),
            _merged("event_types").alias("event_types"), _merged("techniques").alias("techniques"))
        .drop("session")
    )


def blocked_public_addresses(blocklist: DataFrame, as_of) -> DataFrame:
    """Valid, public addresses of a merged blocklist with the time of their block: address and blocked_at."""
    public = net.classify_distinct(blocklist.select(F.col("ip").alias("address")), "address").filter("version is not null and not is_private")
    times = blocklist.select(F.col("ip").alias("address"), F.coalesce("blocked_at", as_timestamp(as_of)).alias("blocked_at"))
    return times.join(public.select("address"), "address")


def address_contacts(events: DataFrame, blocked: DataFrame) -> DataFrame:
    """Which computers exchanged traffic with which blocked addresses, before and after the block.

    ``events`` are scored endpoint events; one that was forwarded twice counts once.
    """
    sides = F.explode(F.array_distinct(F.array("source_ip", "destination_ip"))).alias("address")
    contacts = events.dropDuplicates(["raw_log"]).select("computer_name", "timestamp", "process_name", "endpoint_risk_score", sides)
    return contacts.join(blocked, "address").groupBy("computer_name", "address").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("timestamp") > F.col("blocked_at")).alias("events_after_block"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.array_sort(F.collect_set("process_name")).alias("processes"), F.max("endpoint_risk_score").alias("max_endpoint_score"))


def changed_by_feed(alerts: DataFrame, old_feed: DataFrame, new_feed: DataFrame, as_of) -> DataFrame:
    """Distinct alerts whose risk level or priority differs between two versions of the ownership feed.

    Level and priority depend on the feed through the source address alone, so
    only alerts from addresses that the versions judge differently are scored again.
    """
    addresses = alerts.select(F.col("source_ip").alias("address")).distinct()
    old, new = (intel.address_intel(addresses, intel.intel_networks(feed)) for feed in (old_feed, new_feed))
    judged = lambda lookup, name: lookup.select("address", F.struct("org", "country", "asn", "abuse_score").alias(name))
    changed = judged(old, "before").join(judged(new, "after"), "address").filter(~F.col("before").eqNullSafe(F.col("after")))
    again = alerts.join(changed.select(F.col("address").alias("source_ip")), "source_ip", "left_semi")

    def scored(lookup: DataFrame, prefix: str) -> DataFrame:
        rows = triage.triage_rules(enrich.enrich_with_lookup(again, lookup, extra_columns=["alert_key"]), as_of, rank=False)
        return rows.select("alert_key", "id", "source_ip", F.col("risk_level").alias(f"{prefix}_level"),
                           F.col("risk_score").alias(f"{prefix}_score"), F.col("priority").alias(f"{prefix}_priority"))

    both = scored(old, "old").join(scored(new, "new").drop("id", "source_ip"), "alert_key")
    return both.filter("old_level != new_level or old_priority != new_priority").select(
        "alert_key", "id", "source_ip", "old_level", "new_level", "old_score", "new_score", "old_priority", "new_priority")


WEEK_HOURS = 168


def volume_spikes(alerts: DataFrame, factor: float = 3, min_alerts: int = 5) -> DataFrame:
    """Hours in which an event type raised far more distinct alerts than in the week before.

    A spike has at least ``min_alerts`` alerts and more than the mean of the
    168 hours before plus ``factor`` of their standard deviations. Both sides
    are compared as squared whole numbers, so rounding decides nothing. Alerts
    without a timestamp are left out, and so is the first week. Alerts are
    added up by hour first; only hours are put in order.
    """
    ratio = Fraction(str(factor))
    if ratio < 0:
        raise ValueError("factor must not be negative")
    hour = F.floor(F.unix_seconds("timestamp") / 3600).cast("long").alias("_hour")
    by_source = alerts.filter(F.col("timestamp").isNotNull()).dropDuplicates(schemas.CANONICAL_COLUMNS).groupBy(
        "event_type", hour, "source_ip").agg(F.count(F.lit(1)).alias("n"))
    hourly = by_source.groupBy("event_type", "_hour").agg(
        F.sum("n").alias("alerts"), F.min(F.struct((-F.col("n")).alias("less"), F.col("source_ip"))).alias("top"))
    week = Window.partitionBy("event_type").orderBy("_hour").rangeBetween(-WEEK_HOURS, -1)
    whole = lambda column: column.cast("decimal(38,0)")
    count = whole(F.col("alerts")).cast("decimal(18,0)")
    sums = hourly.withColumn("_sum", F.coalesce(F.sum("alerts").over(week), F.lit(0))).withColumn(
        "_squares", F.coalesce(whole(F.sum(count * count).over(week)), whole(F.lit(0))))
    total = F.col("_sum").cast("decimal(18,0)")
    above = F.col("alerts") * WEEK_HOURS - F.col("_sum")
    scaled = (above * ratio.denominator).cast("decimal(18,0)")
    spread = whole(F.col("_squares") * WEEK_HOURS - total * total)
    judged = F.col("_hour") >= hourly.select(F.min("_hour") + WEEK_HOURS).scalar()
    return sums.filter(
        judged & (F.col("alerts") >= min_alerts) & (above > 0) & (scaled * scaled > spread * F.lit(ratio.numerator ** 2))
    ).select(
        "event_type", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), "alerts",
        (F.col("_sum") / F.lit(float(WEEK_HOURS))).alias("expected"), (F.sqrt(spread.cast("double")) / WEEK_HOURS).alias("deviation"),
        F.col("top.source_ip").alias("top_source"), (-F.col("top.less")).alias("top_source_alerts"))


def evidence_for(alerts: DataFrame, siem_items: DataFrame, endpoint_events: DataFrame, window_minutes: float = 15) -> DataFrame:
    """What both feeds saw of each alert's source at most ``window_minutes`` before or after the alert.

    Alerts need alert_key, id, timestamp and source_ip. Records of a feed count
    once for an alert, even with its source on both sides. Alerts and records
    are laid out by address and stretch of time, so a busy address is spread
    over many groups; a record near the edge of a stretch is put in both.
    """
    reach = int(window_minutes * 60_000_000)
    stretch = max(8 * reach, 3_600_000_000)

    def seen(records: DataFrame, score: Column, siem: int) -> DataFrame:
        at = F.unix_micros("timestamp")
        slots = F.array_distinct(F.array(*[F.floor((at + shift) / stretch).cast("long") for shift in (-reach, reach)]))
        sides = records.select("timestamp", score.cast("int").alias("score"), F.explode(F.array_distinct(F.array("source_ip", "destination_ip"))).alias("source_ip"))
        return sides.groupBy("source_ip", "timestamp").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("score")).select(
            "source_ip", "timestamp", F.explode(slots).alias("_slot"), F.col("timestamp").alias("_seen"), F.col("score").alias("_score"),
            (F.col("n") * siem).alias("_siem"), (F.col("n") * (1 - siem)).alias("_endpoint"))

    asked = alerts.select("alert_key", "id", "timestamp", "source_ip", F.floor(F.unix_micros("timestamp") / stretch).cast("long").alias("_slot"))
    addresses = asked.select("source_ip").distinct()
    records = seen(siem_items, F.lit(None), 1).unionByName(seen(endpoint_events, F.col("endpoint_risk_score"), 0))
    rows = asked.unionByName(records.join(addresses, "source_ip", "left_semi"), allowMissingColumns=True)
    near = Window.partitionBy("source_ip", "_slot").orderBy(F.unix_micros("timestamp")).rangeBetween(-reach, reach)
    total = lambda name: F.coalesce(F.sum(name).over(near), F.lit(0)).cast("long")
    return rows.select(
        "alert_key", "id", "timestamp", "source_ip", total("_siem").alias("siem_items"), total("_endpoint").alias("endpoint_events"),
        F.min("_seen").over(near).alias("first_evidence"), F.max("_seen").over(near).alias("last_evidence"),
        F.max("_score").over(near).alias("max_endpoint_score"),
    ).filter(F.col("alert_key").isNotNull())
