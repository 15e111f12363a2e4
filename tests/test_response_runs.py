"""The all-source job, the job with a saved model and the stream's statistics."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from alertflow import schemas
from alertflow.operators import respond
from alertflow.plans import model, runs
from alertflow.streaming import jobs

FIRST, SECOND = "2025-07-01 00:00:00", "2025-07-02 00:00:00"


def alert(**fields):
    """A made-up alert record; unnamed fields are absent."""
    row = {f.name: None for f in schemas.ALERT_RECORD_SCHEMA.fields}
    row |= {"timestamp": "2025-06-01T10:00:00Z", "source_file": "a.json", "severity": "Critical", "event_type": "Malware Detection",
            "source_ip": "45.33.32.1", "destination_ip": "10.0.0.5", "destination_port": "22", "bytes_transferred": "2000000"} | fields
    return tuple(row[f.name] for f in schemas.ALERT_RECORD_SCHEMA.fields)


@pytest.fixture()
def folder(spark, tmp_path):
    """Made-up alerts, pages and lines of which some repeat and some can't be read."""
    import datetime

    at = datetime.datetime(2025, 6, 2)
    records = [alert(id="a", received_at=at), alert(id="a", received_at=at), alert(id="b", received_at=at, severity="low", source_ip="10.1.1.1"),
               alert(id="c", received_at=at, timestamp="not a time"), alert(id="d", received_at=at, source_ip="9.9.9.9", destination_ip="unknown")]
    item = {"id": "s1", "timestamp": "2025-06-01T11:00:00.000+0000", "rule": {"id": "5", "description": "Login", "level": 13}, "data": {"srcip": "45.33.32.1"}}
    pages = [(1, at, "m", 0, json.dumps({"data": {"affected_items": [item]}})), (2, at, "m", 1, "{cut off")]
    lines = [(1, "c", at, json.dumps({"EventID": 3, "RecordID": "9", "EventData": {"DestinationIp": "8.8.8.8"}})), (2, "c", at, "")]
    networks = [("45.33.32.0/24", "Org", "AS1", "RU", 95, "hosting", at), ("9.9.9.0/24", "Org", "AS2", "CN", 99, "vpn", at)]
    blocks = [("9.9.9.9", "old", "2025-05-01T00:00:00", None, "x - Risk Level: High")]
    for name, rows, schema in (("alert_records", records, schemas.ALERT_RECORD_SCHEMA), ("siem_pages", pages, schemas.SIEM_PAGE_SCHEMA),
                               ("endpoint_lines", lines, schemas.ENDPOINT_LINE_SCHEMA), ("net_intel", networks, schemas.NET_INTEL_SCHEMA),
                               ("prior_blocks", [tuple(b) for b in blocks], schemas.PRIOR_BLOCKS_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_a_saved_model_decides_batch_and_stream(spark, small_folder, scratch_dir):
    path = model.trained_model(spark, small_folder)["path"]
    columns = ["id", "source_ip", "risk_level", "risk_score", "confidence", "priority"]
    rows = lambda df: sorted(map(str, df.select(*columns, F.array_join("actions_taken", ",")).collect()))
    answered = runs.model_response_run(spark, small_folder, path)
    assert rows(answered)
    level_actions = {(r.risk_level, tuple(x for x in r.actions_taken if x != "block_ip")) for r in answered.collect()}
    assert len(level_actions) == len({level for level, _ in level_actions})
    triaged = model.model_triage(spark, small_folder, path)
    assert sorted(map(str, triaged.select("id", "risk_level", "risk_score", "confidence", "priority").collect())) == \
        sorted(map(str, answered.select("id", "risk_level", "risk_score", "confidence", "priority").collect()))
    jobs.run_alert_stream(spark, small_folder, f"{scratch_dir}/stream", model_path=path)
    assert rows(spark.read.parquet(f"{scratch_dir}/stream/processed")) == rows(answered)
    with pytest.raises(Exception):
        runs.run_alert_batch(spark, small_folder, f"{scratch_dir}/none", model_path=f"{scratch_dir}/no-model")


def test_a_batch_that_fails_once_keeps_one_row(spark, folder, scratch_dir, monkeypatch):
    out, audit = f"{scratch_dir}/stream", respond.action_audit

    def fails(*_):
        raise ValueError("made up for the test")

    monkeypatch.setattr(respond, "action_audit", fails)
    with pytest.raises(Exception):
        jobs.run_alert_stream(spark, folder, out)
    monkeypatch.setattr(respond, "action_audit", audit)
    jobs.run_alert_stream(spark, folder, out)
    rows = jobs.batch_statistics(spark, out).collect()
    assert [(r.batch_id, r.alerts_in, r.rejected, r.processed, r.errors) for r in rows] == [(0, 5, 1, 4, 1)]
    assert rows[0].first_received == rows[0].last_received
