"""Enrichment of alerts that lack what it needs."""

from __future__ import annotations

from alertflow import schemas
from alertflow.operators import enrich


def test_alerts_that_cannot_be_enriched_keep_defaults(spark):
    feed = spark.createDataFrame([], schemas.NET_INTEL_SCHEMA)
    # Made-up alerts without most of their columns, one with an address that can't be read.
    alerts = spark.createDataFrame([("a", "45.33.32.1"), ("b", "not an address"), ("c", None)], "id string, source_ip string")
    rows = enrich.enrich_alerts(alerts, feed).orderBy("id").collect()
    assert [r.id for r in rows] == ["a", "b", "c"]
    for row in rows:
        assert (row.source_abuse_score, row.dest_abuse_score) == (0, 0)
        assert {row.source_whois_org, row.source_whois_country, row.source_whois_asn, row.dest_whois_org, row.dest_whois_country} == {"Unknown"}
        assert row.mitre_tags and row.destination_ip is None and row.timestamp is None
