"""Export readers on files written by the test (all values are made up)."""

from __future__ import annotations

import json
import os

from alertflow.operators import normalize
from alertflow.sources.exports import read_csv_alert_files, read_json_alert_files

AS_OF = "2025-07-01 00:00:00"

# Made-up alerts for the test, with awkward text.
ALERTS = [
    {"id": "A-1", "timestamp": "2025-06-05T10:00:00Z", "src_ip": "10.0.0.1", "destination_ip": "8.8.8.8",
     "type": "Port Scan", "description": 'quote " comma , newline\nend', "severity": "High", "src_port": " 80"},
    {"id": "A-2", "timestamp": "06/05/2025 10:00", "source_ip": " 45.33.7.7", "desc": "café \U0001F6A8",
     "bytes": "1.5E4", "unexpected_key": "ignored"},
    {"id": "A-3", "source_ip": "unknown", "description": "", "destination_port": "3.9", "status": "Closed"},
]


def test_json_array_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "json")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as handle:
        json.dump(ALERTS[:2], handle, ensure_ascii=False)
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as handle:
        json.dump(ALERTS[2:], handle)
    with open(os.path.join(folder, "broken.json"), "w", encoding="utf-8") as handle:
        handle.write('[{"id": "X-1", "timestamp": "2025-')  # truncated on purpose
    records, failures = read_json_alert_files(spark, folder)
    assert failures.count() == 1
    parsed = {r["raw_id"]: r for r in normalize.parse_records(records, AS_OF).collect()}
    assert set(parsed) == {"A-1", "A-2", "A-3"}
    assert parsed["A-1"]["description"] == 'quote " comma , newline\nend'
    assert parsed["A-1"]["source_ip"] == "10.0.0.1" and parsed["A-1"]["source_port"] == 80
    assert parsed["A-2"]["description"] == "café \U0001F6A8"
    assert parsed["A-2"]["reject_reason"] == "bytes_transferred"
    assert parsed["A-3"]["description"] == "" and parsed["A-3"]["destination_port"] == 3


def test_missing_folder_gives_no_rows(spark, scratch_dir):
    records, failures = read_json_alert_files(spark, os.path.join(scratch_dir, "absent"))
    assert records.count() == 0 and failures.count() == 0
    records, failures = read_csv_alert_files(spark, os.path.join(scratch_dir, "absent"))
    assert records.count() == 0 and failures.count() == 0


def _csv_cell(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"'


def test_csv_files_align_by_their_own_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    orders = [
        ["id", "timestamp", "src_ip", "destination_ip", "type", "description", "severity", "src_port"],
        ["src_port", "severity", "description", "type", "destination_ip", "src_ip", "timestamp", "id"],
    ]
    for index, order in enumerate(orders):
        with open(os.path.join(folder, f"part{index}.csv"), "w", encoding="utf-8", newline="") as handle:
            handle.write(",".join(order) + "\n")
            handle.write(",".join(_csv_cell(ALERTS[0].get(name)) for name in order) + "\n")
    with open(os.path.join(folder, "other.csv"), "w", encoding="utf-8") as handle:
        handle.write("colour,shape\nred,round\n")
    records, failures = read_csv_alert_files(spark, folder)
    assert failures.count() == 1
    rows = normalize.parse_records(records, AS_OF).collect()
    assert len(rows) == 2
    for row in rows:
        assert row["raw_id"] == "A-1"
        assert row["description"] == 'quote " comma , newline\nend'
        assert row["source_ip"] == "10.0.0.1" and row["event_type"] == "Port Scan" and row["source_port"] == 80


def test_json_files_that_are_no_array_or_hold_other_elements(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "json-odd")
    os.makedirs(folder)
    # Made-up file contents for the test.
    texts = {
        "object.json": '{"id": "X-1"}', "after.json": '[{"id": "X-2"}] and more', "mixed.json": '[{"id": "A-1"}, 7, null, {"id": "A-2"}]',
        "empty.json": "[]", "blank.json": " [ {\"id\": \"A-3\"} ]\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    records, failures = read_json_alert_files(spark, folder)
    assert sorted(r["id"] for r in records.collect()) == ["A-1", "A-2", "A-3"]
    found = {os.path.basename(r["source_file"]): r["readable_records"] for r in failures.collect()}
    assert found == {"object.json": 0, "after.json": 0, "mixed.json": 2}


def test_wide_csv_files_and_repeated_header_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv-odd")
    os.makedirs(folder)
    # Made-up file contents for the test.
    wide = [f"extra{i}" for i in range(40)]
    with open(os.path.join(folder, "wide.csv"), "w", encoding="utf-8") as handle:
        handle.write(",".join(["id", *wide, "severity"]) + "\n" + ",".join(["A-1", *wide, "High"]) + "\n")
    with open(os.path.join(folder, "twice.csv"), "w", encoding="utf-8") as handle:
        handle.write("id,severity,id\nA-2,Low,other\n")
    records, failures = read_csv_alert_files(spark, folder)
    assert sorted((r["id"], r["severity"]) for r in records.collect()) == [("A-1", "High"), ("A-2", "Low")]
    assert failures.count() == 0


def test_ingest_keeps_rejects_and_failed_files(spark, scratch_dir):
    from alertflow.plans import exports

    # Made-up files, some of them broken on purpose.
    files = {"json": {"a.json": json.dumps(ALERTS), "b.json": "[{cut", "c.json": json.dumps([{"id": "Z"}, 5])},
             "csv": {"a.csv": "id,src_port\nA,80\nB,many\n", "b.csv": "x,y\n1,2\n"}}
    want = {"json": ({"A-1", "A-3", "Z"}, ["A-2"], [("b.json", 0), ("c.json", 1)]), "csv": ({"A"}, ["B"], [("b.csv", 0)])}
    for kind, texts in files.items():
        folder, out = os.path.join(scratch_dir, kind), os.path.join(scratch_dir, f"{kind}-out")
        os.makedirs(folder)
        for name, text in texts.items():
            with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
                handle.write(text)
        for _ in range(2):
            alerts = exports.ingest_files(spark, folder, out, kind, AS_OF)
        rejected = spark.read.parquet(f"{out}/records").filter("rejected = 'true'")
        failed = spark.read.parquet(f"{out}/failed_files").collect()
        assert ({r.id for r in alerts.collect()}, [r.raw_id for r in rejected.collect()],
                sorted((os.path.basename(r.source_file), r.readable_records) for r in failed)) == want[kind]
