"""Sessions, contacts with blocked addresses and feed refreshes on hand-worked rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from alertflow import schemas
from alertflow.operators import investigate
from alertflow.plans import alerts, investigation
from alertflow.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 6, 1, 12)


def scored_alerts(spark, rows):
    """Made-up scored alerts from (source, seconds after the start, type, techniques, level, score)."""
    given = ["source_ip", "timestamp", "event_type", "mitre_tags", "risk_level", "risk_score"]
    table = spark.createDataFrame([(s, START + timedelta(seconds=t), *rest) for s, t, *rest in rows],
                                  "source_ip string, timestamp timestamp, event_type string, mitre_tags array<string>, risk_level string, risk_score double")
    return table.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schemas.CANONICAL_ALERT_SCHEMA.fields if f.name not in given})


def test_sessions_end_after_a_longer_gap_only(spark):
    rows = [("a", 0, "Scan", ["T2", "T1"], "Low", 10.0), ("a", 1800, "scan", ["T1"], "High", 90.0), ("a", 1800, "scan", ["T1"], "High", 90.0),
            ("a", 3601, "Zap", ["T3"], "Low", 5.0), ("", 1799, "x", [], "Low", 1.0)]
    got = sorted(tuple(r) for r in investigate.alert_sessions(scored_alerts(spark, rows)).collect())
    at = lambda seconds: START + timedelta(seconds=seconds)
    assert got == [("", at(1799), at(1799), 1, 0, 1.0, ["x"], []),
                   ("a", at(0), at(1800), 2, 1, 90.0, ["Scan", "scan"], ["T1", "T2"]),
                   ("a", at(3601), at(3601), 1, 0, 5.0, ["Zap"], ["T3"])]


def test_a_busy_source_equals_a_walk_over_its_alerts(spark):
    rng = random.Random(6)
    times, at = [], 0
    for _ in range(3000):
        at += rng.choice([0, 1, 60, 600, 1799, 1800, 1801, 4000])
        times.append(at)
    want = [[times[0], times[0], 0]]
    for t in sorted(set(times)):
        if t - want[-1][1] > 1800:
            want.append([t, t, 0])
        want[-1][1:] = [t, want[-1][2] + 1]
    rng.shuffle(times)
    table = scored_alerts(spark, [("a", t, "x", ["T"], "Low", 1.0) for t in times]).repartition(16)
    got = investigate.alert_sessions(table).orderBy("session_start").collect()
    seconds = lambda t: int((t - START).total_seconds())
    assert [[seconds(r.session_start), seconds(r.session_end), r.alerts] for r in got] == want


def test_contacts_before_and_after_the_block(spark):
    at = lambda hours: START + timedelta(hours=hours)
    blocked = spark.createDataFrame([("8.8.8.8", START), ("9.9.9.9", None), ("10.0.0.1", START), ("unknown", START)], "ip string, blocked_at timestamp")
    events = [("pc", at(-1), "b.exe", 20, "8.8.8.8", "10.0.0.9", "1"), ("pc", at(-1), "b.exe", 20, "8.8.8.8", "10.0.0.9", "1"),
              ("pc", at(1), "a.exe", 50, "8.8.8.8", "8.8.8.8", "2"), ("pc", START, "a.exe", 0, "8.8.8.8", "9.9.9.9", "3"),
              ("PC", at(1), "a.exe", 50, "10.0.0.1", "unknown", "4")]
    events = spark.createDataFrame(events, "computer_name string, timestamp timestamp, process_name string, endpoint_risk_score int, "
                                           "source_ip string, destination_ip string, raw_log string")
    got = investigate.address_contacts(events, investigate.blocked_public_addresses(blocked, "2025-07-01 00:00:00"))
    assert sorted(tuple(r) for r in got.collect()) == [("pc", "8.8.8.8", 3, 1, at(-1), at(1), ["a.exe", "b.exe"], 50),
                                                       ("pc", "9.9.9.9", 1, 0, START, START, ["a.exe"], 0)]


def test_feed_refresh_lists_what_a_full_triage_of_both_versions_gives(spark, small_folder):
    changed = investigation.intel_refresh_retriage(spark, small_folder).collect()
    assert changed
    stages = alerts.AlertStages(spark, small_folder)
    known = stages.feed.filter(F.col("updated_at") <= "2025-06-01 00:00:00")
    from alertflow.operators import enrich, triage

    def levels(feed):
        rows = triage.triage_rules(enrich.enrich_alerts(stages.normalized, feed), alerts.RUN_AS_OF, rank=False)
        return {tuple(str(r[c]) for c in schemas.CANONICAL_COLUMNS): (r.risk_level, r.priority) for r in rows.collect()}

    old, new = levels(known), levels(stages.feed)
    assert sorted((*old[k], *new[k]) for k in old if old[k] != new[k]) == sorted((r.old_level, r.old_priority, r.new_level, r.new_priority) for r in changed)
    assert investigation.intel_refresh_retriage(spark, small_folder, cutoff="2030-01-01 00:00:00").count() == 0


def test_times_of_triage_and_action_can_be_given(spark, small_folder):
    base = alerts.detection_response_times(spark, small_folder).first()
    later = alerts.detection_response_times(spark, small_folder, triage_time="2025-07-01 00:10:00", action_time="2025-07-01 01:00:00").first()
    assert abs(later[0] - base[0] - 10) < 1e-6 and abs(later[1] - base[1] - 60) < 1e-6


def test_spikes_equal_a_walk_over_all_hours(spark):
    rng = random.Random(3)
    rows = [("a", "scan", h * 3600 + i) for h in range(400) for i in range(rng.choice([0, 0, 1, 2, 3, 12]))]
    rows += [(s, "rare", 300 * 3600 + i) for s in ("y", "x") for i in range(3)] + [("x", "early", i) for i in range(50)]
    table = scored_alerts(spark, [(s, t, kind, ["T"], "Low", 1.0) for s, kind, t in rows + rows[:200]]).withColumn("timestamp", F.col("timestamp"))
    want = set()
    for kind in ("scan", "rare", "early"):
        counts = [sum(k == kind and t // 3600 == h for _, k, t in rows) for h in range(401)]
        for h in range(168, 401):
            week = counts[h - 168:h]
            n, total, squares = counts[h], sum(week), sum(c * c for c in week)
            if n >= 5 and 168 * n > total and (168 * n - total) ** 2 > 9 * (168 * squares - total ** 2):
                want.add((kind, START + timedelta(hours=h), n, round(total / 168, 9)))
    got = investigate.volume_spikes(table).collect()
    assert {(r.event_type, r.hour, r.alerts, round(r.expected, 9)) for r in got} == want and len(got) == len(want)
    assert [(r.top_source, r.top_source_alerts, r.deviation) for r in got if r.event_type == "rare"] == [("x", 3, 0.0)]


def test_a_count_exactly_at_the_limit_is_no_spike(spark):
    # 84 hours of 4 and 84 of 0: mean 2 and deviation 2, so the limit is 8 at a factor of 3.
    base = [("a", h * 3600 + i, "scan", ["T"], "Low", 1.0) for h in range(0, 168, 2) for i in range(4)]
    at = lambda n: [("a", 168 * 3600 + i, "scan", ["T"], "Low", 1.0) for i in range(n)]
    assert investigate.volume_spikes(scored_alerts(spark, base + at(8))).count() == 0
    assert [(r.expected, r.deviation) for r in investigate.volume_spikes(scored_alerts(spark, base + at(9))).collect()] == [(2.0, 2.0)]


def test_evidence_equals_comparing_every_pair(spark):
    rng = random.Random(4)
    some = lambda n: [(START + timedelta(seconds=rng.randrange(0, 40000, 300)), rng.choice("abc"), rng.choice("abcd"), rng.randrange(100)) for _ in range(n)]
    asked, siem, events = some(80), some(150), some(150)
    schema = "timestamp timestamp, source_ip string, destination_ip string, endpoint_risk_score int"
    alerts = spark.createDataFrame([(f"k{i}", f"id{i}", a[0], a[1]) for i, a in enumerate(asked)], "alert_key string, id string, timestamp timestamp, source_ip string")
    for minutes in (0, 15, 240):
        near = lambda a, rows: [r for r in rows if a[1] in r[1:3] and abs(r[0] - a[0]) <= timedelta(minutes=minutes)]
        want = []
        for i, a in enumerate(asked):
            s, e = near(a, siem), near(a, events)
            times = [r[0] for r in s + e]
            want.append((f"k{i}", f"id{i}", a[0], a[1], len(s), len(e), min(times, default=None), max(times, default=None), max((r[3] for r in e), default=None)))
        got = investigate.evidence_for(alerts, spark.createDataFrame(siem, schema), spark.createDataFrame(events, schema), minutes)
        assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, want))


def test_evidence_works_out_the_high_alerts_once(spark, scratch_dir):
    # All records are made up for this test; each was delivered twice.
    source, at = "203.0.114.7", "2025-06-01T12:00:00Z"
    alert = {"id": "a1", "timestamp": at, "source_ip": source, "destination_ip": "10.0.0.1", "severity": "Critical", "source_file": "a.json"}
    item = {"id": "1", "timestamp": "2025-06-01T12:05:00Z", "data": {"srcip": source, "dstip": "10.0.0.1"}}
    page = json.dumps({"data": {"affected_items": [item]}})
    line = json.dumps({"EventID": 3, "RecordID": "1", "TimeCreated": "2025-06-01T12:10:00Z", "EventData": {"SourceIp": "10.0.0.1", "DestinationIp": source}})
    rows = {
        "alert_records": [alert, alert, {**alert, "id": "a2", "source_ip": "not an address"}],
        "net_intel": [{"cidr": "203.0.114.0/24", "org": "Example", "country": "RU", "abuse_score": 100, "updated_at": START}],
        "siem_pages": [{"page_id": 1, "body": page}, {"page_id": 2, "body": page}],
        "endpoint_lines": [{"line_id": 1, "line": line}, {"line_id": 2, "line": line}],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, TABLE_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    evidence = investigation.incident_evidence(spark, scratch_dir)
    got = evidence.select("id", "siem_items", "endpoint_events", "first_evidence", "last_evidence", "max_endpoint_score").collect()
    assert [tuple(r) for r in got] == [("a1", 1, 1, START + timedelta(minutes=5), START + timedelta(minutes=10), 20)]
    assert not [f for f in evidence.inputFiles() if "alert_records" in f]
