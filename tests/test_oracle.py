"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from alertflow.plans import alerts, feeds
from alertflow.plans.oracle import ORACLE_SQL

TABLES = ["alert_records", "net_intel", "prior_blocks", "siem_pages", "endpoint_lines"]
JOBS = {
    "alert_normalize": alerts.alert_normalize,
    "alert_rejects": alerts.alert_rejects,
    "event_time_parse": alerts.event_time_parse,
    "watchlist_match": alerts.watchlist_match,
    "block_exemption": alerts.block_exemption,
    "resolver_allowlist": alerts.resolver_allowlist,
    "technique_tags": alerts.technique_tags,
    "alert_timeline": alerts.alert_timeline,
    "siem_high_level_alerts": feeds.siem_high_level_alerts,
    "endpoint_risk_score": feeds.endpoint_risk_score,
}


def _normal(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(records):
    return sorted((tuple(_normal(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(ORACLE_SQL[name])
    columns = [d[0] for d in want.description]
    want_rows = _rows(want.fetchall())
    got = JOBS[name](spark, folder)
    assert got.columns == columns
    assert _rows(got.collect()) == want_rows
