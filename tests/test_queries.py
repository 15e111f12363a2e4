"""Registered jobs over the small tables: row-count laws and cross-checks.

The `odd` folder holds the same tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from alertflow.plans import alerts, feeds, runs
from alertflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_record_is_normalized_or_rejected(spark, folder):
    records = read_table(spark, folder, "alert_records").count()
    normalized = alerts.alert_normalize(spark, folder).count()
    rejected = alerts.alert_rejects(spark, folder)
    assert normalized + rejected.count() == records
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"timestamp", "source_port", "destination_port", "bytes_transferred"}


def test_enrichment_and_triage_keep_rows(spark, folder):
    normalized = alerts.alert_normalize(spark, folder).count()
    assert alerts.alert_enrich(spark, folder).count() == normalized
    triaged = alerts.alert_triage_rules(spark, folder)
    ranks = triaged.agg(F.count(F.lit(1)).alias("n"), F.min("queue_rank").alias("lo"), F.max("queue_rank").alias("hi")).first()
    assert ranks["n"] == normalized and ranks["lo"] == 1 and ranks["hi"] <= normalized
    top = alerts.analyst_queue_top100(spark, folder)
    expected = triaged.filter(F.col("queue_rank") <= 100).select("id", "queue_rank")
    assert sorted(top.select("id", "queue_rank").collect()) == sorted(expected.collect())


def test_triage_summary_matches_counts(spark, folder):
    summary = alerts.triage_summary(spark, folder).first()
    counts = {r["risk_level"]: r["alerts"] for r in alerts.risk_level_counts(spark, folder).collect()}
    assert summary["total_alerts"] == sum(counts.values())
    assert summary["high_risk_count"] == counts.get("High", 0)
    assert summary["critical_alerts"] == summary["high_risk_count"]


def test_blocks_are_new_distinct_and_eligible(spark, folder):
    blocks = alerts.block_decisions(spark, folder).collect()
    ips = [b["ip"] for b in blocks]
    assert len(ips) == len(set(ips))
    prior = {r["ip"] for r in read_table(spark, folder, "prior_blocks").select("ip").collect()}
    assert not set(ips) & prior
    exempt = ("192.168.", "10.", "172.16.", "172.17.", "172.18.", "172.19.", "172.2", "172.3", "127.")
    assert not [ip for ip in ips if ip.startswith(exempt)]
    outcomes = alerts.alert_outcomes(spark, folder)
    owners = outcomes.filter(F.col("block_outcome") == "blocked").select("source_ip").distinct().count()
    assert owners == len(ips)
    merged = alerts.blocklist_merge(spark, folder)
    assert merged.count() == merged.select("ip").distinct().count()


def test_outcomes_and_writeback_keep_rows(spark, folder):
    n = alerts.alert_normalize(spark, folder).count()
    assert alerts.alert_outcomes(spark, folder).count() == n
    writeback = feeds.case_writeback(spark, folder)
    assert writeback.count() == n
    cases = feeds.alert_case_records(spark, folder)
    assert cases.count() == cases.select("case_id").distinct().count()


def test_siem_scan_counts_items(spark, folder):
    pages = read_table(spark, folder, "siem_pages").select("body").collect()
    expected = 0
    for row in pages:
        try:
            doc = json.loads(row["body"])
        except (TypeError, ValueError):
            continue
        items = ((doc or {}).get("data") or {}).get("affected_items") if isinstance(doc, dict) else None
        expected += len(items or [])
    assert feeds.siem_page_scan(spark, folder).count() == expected
    cases = feeds.feed_case_run(spark, folder)
    assert cases.count() == cases.select("case_id").distinct().count()


def test_endpoint_lines_are_split_without_loss(spark, folder):
    lines = read_table(spark, folder, "endpoint_lines").count()
    assert feeds.endpoint_alert_ingest(spark, folder).count() + feeds.endpoint_unreadable(spark, folder).count() == lines


def test_multi_source_keeps_every_row(spark, folder):
    total = feeds.multi_source_ingest(spark, folder).count()
    parts = (
        alerts.alert_normalize(spark, folder).count()
        + feeds.siem_flatten(spark, folder).count()
        + feeds.endpoint_flatten(spark, folder).count()
    )
    assert total == parts


def test_batch_run_summary(spark, folder):
    summary = runs.alert_batch_run(spark, folder).first()
    assert summary["alerts_in"] == summary["processed"] + summary["rejected"]
    assert summary["processed"] == summary["low_count"] + summary["medium_count"] + summary["high_count"]
    assert summary["new_block_rows"] == alerts.block_decisions(spark, folder).count()
    report = runs.run_statistics(spark, folder).first()
    assert (report["successful_runs"], report["alerts_processed"], report["errors"]) == (1, summary["processed"], 0)


def test_csv_export_round_trip(spark, folder):
    exported = runs.result_export_csv(spark, folder)
    outcomes = alerts.alert_outcomes(spark, folder)
    assert exported.count() == outcomes.count()
    expected = outcomes.select("id", F.array_join("actions_taken", ", ").alias("actions_taken"), "action_status")
    assert exported.select("id", "actions_taken", "action_status").exceptAll(expected).count() == 0


def test_absent_sources_contribute_nothing(spark, small_folder, scratch_dir):
    import shutil

    only_exports = os.path.join(scratch_dir, "exports_only")
    os.makedirs(only_exports)
    shutil.copy(os.path.join(small_folder, "alert_records.parquet"), only_exports)
    combined = feeds.multi_source_ingest(spark, only_exports)
    assert combined.count() == alerts.alert_normalize(spark, small_folder).count()
    assert {r["origin"] for r in combined.select("origin").distinct().collect()} == {"export"}
    empty = os.path.join(scratch_dir, "nothing")
    os.makedirs(empty)
    assert feeds.multi_source_ingest(spark, empty).count() == 0
