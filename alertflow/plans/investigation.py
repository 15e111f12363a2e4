"""Jobs for investigating what the alert run found."""

from __future__ import annotations

from pyspark.sql import functions as F

from alertflow.functions import net
from alertflow.operators import feeds as feed_records
from alertflow.operators import investigate, normalize
from alertflow.operators import spread as spread_inside
from alertflow.operators.normalize import as_timestamp
from alertflow.plans import feeds
from alertflow.plans.alerts import RUN_AS_OF, AlertStages, blocklist_merge, use_utc
from alertflow.session import checkpoint_root, run_folder
from alertflow.sources.tables import read_optional_table, read_table, spread


def source_alert_sessions(spark, folder, as_of=RUN_AS_OF, gap_minutes: float = 30):
    """Each source's alerts in bursts of activity, to work as one incident."""
    return investigate.alert_sessions(AlertStages(spark, folder, as_of).scored, gap_minutes)


def blocked_address_contacts(spark, folder, as_of=RUN_AS_OF):
    """Computers that exchanged traffic with blocked addresses, and how much of it came after the block."""
    blocked = investigate.blocked_public_addresses(blocklist_merge(spark, folder, as_of), as_of)
    return investigate.address_contacts(feeds.endpoint_alert_ingest(spark, folder, as_of), blocked)


def intel_refresh_retriage(spark, folder, as_of=RUN_AS_OF, cutoff: str = "2025-06-01 00:00:00"):
    """Alerts that the ownership feed of today judges differently than the one known at the cutoff."""
    stages = AlertStages(spark, folder, as_of)
    known = stages.feed.filter(F.col("updated_at") <= as_timestamp(cutoff))
    return investigate.changed_by_feed(normalize.dedup_alerts(stages.normalized), known, stages.feed, as_of)


def alert_volume_spikes(spark, folder, factor: float = 3, min_alerts: int = 5):
    """Hours in which an event type raised far more alerts than in the week before, and the source behind most of them."""
    use_utc(spark)
    # Without a run time, alerts that name no event time keep none.
    alerts = normalize.normalize_alerts(spread(read_table(spark, folder, "alert_records")), F.lit(None))
    return investigate.volume_spikes(alerts, factor, min_alerts)


def incident_evidence(spark, folder, as_of=RUN_AS_OF, window_minutes: float = 15):
    """What the SIEM and the endpoints saw of each High alert's source around that time."""
    # Digests stand for alerts, items and lines, so that only small rows are compared. The alerts are written once, since several steps read them.
    high = AlertStages(spark, folder, as_of).scored.filter("risk_level = 'High'")
    path = run_folder(spark, "high-alerts")
    high.select(normalize.alert_key().alias("alert_key"), "id", "timestamp", "source_ip").distinct().write.parquet(path)
    distinct_alerts = spark.read.parquet(path)
    valid = net.classify_distinct(distinct_alerts.select("source_ip"), "source_ip").filter("version is not null")
    alerts = distinct_alerts.join(valid.select("source_ip"), "source_ip", "left_semi")
    items = feed_records.scan_siem_pages(read_optional_table(spark, folder, "siem_pages")).withColumn("_item_key", feed_records.siem_item_key())
    siem = feed_records.flatten_siem(items, as_of, keep=["_item_key"]).select("_item_key", "timestamp", "source_ip", "destination_ip").distinct()
    events = feed_records.score_endpoint(feed_records.flatten_endpoint(read_optional_table(spark, folder, "endpoint_lines"), as_of)).select(
        F.sha2("raw_log", 256).alias("_line_key"), "timestamp", "source_ip", "destination_ip", "endpoint_risk_score").distinct()
    return investigate.evidence_for(alerts, siem, events, window_minutes)


def compromise_spread(spark, folder, as_of=RUN_AS_OF):
    """Internal addresses that an intruder could have reached from blocked ones, so that responders know what to isolate."""
    checkpoint_root(spark)
    blocked = investigate.blocked_public_addresses(blocklist_merge(spark, folder, as_of), as_of)
    return spread_inside.reached_hosts(feeds.endpoint_alert_ingest(spark, folder, as_of), blocked)
