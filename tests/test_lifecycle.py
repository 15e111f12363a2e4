"""The state of alerts against a walk over their deliveries, all at once and in parts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from alertflow import schemas
from alertflow.plans import lifecycle

START = datetime(2025, 6, 1)


def made_up_records(seed: int, n: int) -> list[dict]:
    rng = random.Random(seed)
    return [{"id": rng.choice(["a", "b", "c", "d", "A", " ", "UNKNOWN", None]), "status": rng.choice(["New", " closed ", "CLOSED"]),
             "description": rng.choice(["x", "y"]), "received_at": START + timedelta(minutes=rng.randrange(30)), "source_file": "a.json"}
            for _ in range(n)]


def expected(records: list[dict]) -> list[tuple]:
    rows = []
    for name in sorted({r["id"] for r in records} - {" ", "UNKNOWN", None}):
        mine = [r for r in records if r["id"] == name]
        opened = [r["received_at"] for r in mine if r["status"].strip().lower() != "closed"]
        first, last = min(r["received_at"] for r in mine), max(r["received_at"] for r in mine)
        is_open = last in opened
        closed = None if is_open else min(r["received_at"] for r in mine if not opened or r["received_at"] > max(opened))
        rows.append((name, first, last, len({(r["status"], r["description"]) for r in mine}), "Low", is_open, closed,
                     None if is_open else (closed - first).total_seconds() / 60))
    return rows


def store(spark, folder: str, records: list[dict]) -> str:
    names = [f.name for f in schemas.ALERT_RECORD_SCHEMA.fields]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schemas.ALERT_RECORD_SCHEMA).write.parquet(f"{folder}/alert_records.parquet")
    spark.createDataFrame([], schemas.NET_INTEL_SCHEMA).write.parquet(f"{folder}/net_intel.parquet")
    return folder


def test_states_do_not_depend_on_order_or_repeats(spark, scratch_dir):
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    early, late = made_up_records(1, 12), made_up_records(2, 9)
    first, second = store(spark, f"{scratch_dir}/early", early), store(spark, f"{scratch_dir}/late", late)
    want = expected(early + late)
    for name, order in (("x", (first, second)), ("y", (second, first, second))):
        for folder in order:
            got = rows(lifecycle.track_alerts(spark, folder, f"{scratch_dir}/{name}"))
        assert got == want
    assert any(r[5] for r in want) and any(not r[5] for r in want)
    only = store(spark, f"{scratch_dir}/one", [dict(early[0], id="z")])
    assert rows(lifecycle.track_alerts(spark, only, f"{scratch_dir}/x"))[:-1] == want
    none = store(spark, f"{scratch_dir}/none", [])
    assert len(rows(lifecycle.track_alerts(spark, none, f"{scratch_dir}/x"))) == len(want) + 1
