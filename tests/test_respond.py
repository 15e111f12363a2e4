"""Block decisions, outcomes, audit and blocklist merge on hand-built alerts
(all ids and addresses are made up for the test)."""

from __future__ import annotations

import datetime as dt

from alertflow import schemas
from alertflow.operators import metrics, respond

AS_OF = "2025-07-01 00:00:00"
T = dt.datetime(2025, 6, 1, 12, 0)


def _triaged(spark, rows):
    """Minimal triaged rows: canonical columns plus level, score and priority."""
    full = []
    for alert_id, source, level, score, priority, ts in rows:
        full.append((alert_id, ts, source, "10.9.9.9", "Port Scan", "desc", "High", "ua", 1, 22, "TCP", 1, "New",
                     level, score, priority))
    schema = schemas.CANONICAL_ALERT_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    return spark.createDataFrame(full, f"{schema}, risk_level string, risk_score double, priority int")


def test_three_high_alerts(spark):
    triaged = _triaged(spark, [
        ("A1", "203.0.113.200", "High", 95.0, 1, T),
        ("A2", "203.0.113.200", "High", 90.0, 1, T),
        ("A3", "10.0.0.15", "High", 85.0, 1, T),
    ])
    prior = spark.createDataFrame([], schemas.PRIOR_BLOCKS_SCHEMA)
    outcomes = {r["id"]: r for r in respond.alert_outcomes(triaged, prior, AS_OF).collect()}
    assert outcomes["A1"]["block_outcome"] == "blocked"
    assert outcomes["A2"]["block_outcome"] == "already blocked"
    assert outcomes["A3"]["block_outcome"] == "skipped"
    assert "block_ip" not in outcomes["A3"]["actions_taken"]
    assert outcomes["A1"]["actions_taken"] == ["log", "monitor", "email_alert", "create_ticket", "block_ip"]
    blocks = respond.block_decisions(triaged, prior, AS_OF).collect()
    assert [(b["ip"], b["alert_id"]) for b in blocks] == [("203.0.113.200", "A1")]
    assert blocks[0]["rule"] == "iptables -A INPUT -s 203.0.113.200 -j DROP"
    summary = metrics.response_summary(respond.alert_outcomes(triaged, prior, AS_OF)).first()
    assert summary["ips_blocked"] == 2 and summary["distinct_ips_blocked"] == 1
    audit = respond.action_audit(respond.alert_outcomes(triaged, prior, AS_OF, keep_columns=True), AS_OF).collect()
    assert len(audit) == 15 and {a["status"] for a in audit} == {"Success"}
    assert sorted(a["outcome"] for a in audit if a["action"] == "block_ip") == ["already blocked", "blocked", "skipped"]


def test_prior_blocks_and_invalid_sources(spark):
    triaged = _triaged(spark, [
        ("B1", "45.33.7.7", "High", 70.0, 1, T),
        ("B2", "unknown", "High", 70.0, 1, T),
        ("B3", "45.33.7.7 ", "High", 70.0, 1, T),
        ("B4", "198.51.99.1", "Medium", 50.0, 2, T),
    ])
    prior = spark.createDataFrame([("45.33.7.7", "P1", "2025-01-01T00:00:00.000000", None, "x - Risk Level: High")],
                                  schemas.PRIOR_BLOCKS_SCHEMA)
    blocks = {b["ip"]: b for b in respond.block_decisions(triaged, prior, AS_OF).collect()}
    assert set(blocks) == {"unknown", "45.33.7.7 "}
    assert blocks["unknown"]["rule"] is None and blocks["45.33.7.7 "]["rule"] is None
    outcomes = {r["id"]: r for r in respond.alert_outcomes(triaged, prior, AS_OF).collect()}
    assert outcomes["B1"]["block_outcome"] == "already blocked"
    assert outcomes["B4"]["block_outcome"] is None


def test_owner_is_first_in_queue_order(spark):
    rows = [(f"H{i}", "94.102.57.203", "High", 60.0 + (i % 7), 1 if i % 3 else 2, T + dt.timedelta(minutes=i))
            for i in range(300)]
    triaged = _triaged(spark, rows).repartition(5)
    prior = spark.createDataFrame([], schemas.PRIOR_BLOCKS_SCHEMA)
    first = min(rows, key=lambda r: (r[4], -r[3], r[5], r[0]))
    blocks = respond.block_decisions(triaged, prior, AS_OF).collect()
    assert [(b["ip"], b["alert_id"]) for b in blocks] == [("94.102.57.203", first[0])]


def test_merge_keeps_prior_rows(spark):
    prior = spark.createDataFrame(
        [("1.2.3.4", "P2", "2025-02-01 00:00:00", None, "r"), ("1.2.3.4", "P1", "2025-01-01T00:00:00.000000", None, "r"),
         ("1.2.3.4", "P1", "2025-01-01T00:00:00.000000", None, "r")],
        schemas.PRIOR_BLOCKS_SCHEMA,
    )
    new = spark.createDataFrame([("5.6.7.8", "N1", dt.datetime(2025, 7, 1), "rule", "why")],
                                "ip string, alert_id string, blocked_timestamp timestamp, rule string, reason string")
    merged = {r["ip"]: r for r in respond.merge_blocklist(prior, new).collect()}
    assert merged["1.2.3.4"]["alert_id"] == "P1" and merged["1.2.3.4"]["origin"] == "prior"
    assert merged["5.6.7.8"]["origin"] == "new"


def test_playbook_skips_unknown_actions(spark):
    triaged = _triaged(spark, [("C1", "1.1.1.1", "Odd", 10.0, 3, T), ("C2", "1.1.1.1", "Low", 10.0, 3, T)])
    rows = respond.expand_playbook(triaged, {"Low": ("log", "page_someone", "monitor")}).orderBy("alert_id", "step").collect()
    assert [(r["alert_id"], r["step"], r["action"]) for r in rows] == [("C1", 1, "log"), ("C2", 1, "log"), ("C2", 3, "monitor")]


def test_decisions_do_not_depend_on_partitioning(spark, small_folder):
    from alertflow.plans import alerts as plan

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            stages = plan.AlertStages(spark, small_folder, "2025-07-01 00:00:00", records=plan.AlertStages(
                spark, small_folder).records.repartition(int(partitions)))
            rows = respond.block_decisions(stages.scored, stages.prior_blocks, AS_OF).collect()
            results.append(sorted(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
