"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement runs over the input tables registered as views under their
table names. The shared steps are composed here: `parsed` chooses and parses
the raw fields, and `canonical` is the normalized alert built from it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _with_parsed(body: str) -> str:
    return f"WITH parsed AS ({load('parsed_alert_records')})\n{body}"


def _with_canonical(body: str) -> str:
    return (
        f"WITH parsed AS ({load('parsed_alert_records')}),\n"
        f"canonical AS ({load('canonical_alerts')})\n{body}"
    )


ORACLE_SQL = {
    "alert_normalize": _with_parsed(load("canonical_alerts")),
    "alert_rejects": _with_parsed(load("rejected_alerts")),
    "event_time_parse": _with_parsed(load("event_time_status")),
    "watchlist_match": _with_canonical(load("source_watchlist_flags")),
    "block_exemption": _with_canonical(load("block_exempt_sources")),
    "resolver_allowlist": _with_canonical(load("resolver_flags")),
    "technique_tags": _with_canonical(load("technique_tag_lists")),
    "alert_timeline": _with_canonical(load("alert_timeline_positions")),
    "siem_high_level_alerts": load("siem_high_level_items"),
    "endpoint_risk_score": load("endpoint_event_scores"),
}
