"""Rule score, threat score, factors, tiers and endpoint score on hand-worked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from alertflow.operators import enrich, feeds, triage

# src abuse, dst abuse, country, source ip, external, port, event type, severity, bytes,
# expected factor count, threat score, points, level
CASES = [
    (0, 0, "Local", "10.0.0.1", False, 80, "Phishing Attempt", "Low", 50000, 0, 0, 5.0, "Low"),
    (0, 0, "US", "8.8.4.4", True, 80, "Phishing Attempt", "High", 100, 1, 10, 30.0, "Low"),
    (1, 0, "US", "8.8.4.4", True, 80, "Phishing Attempt", "High", 100, 1, 11, 30.4, "Medium"),
    (50, 40, "US", "8.8.4.4", True, 993, "Port Scan", "Low", 50001, 0, 80, 60.0, "Medium"),
    (51, 40, "US", "8.8.4.4", True, 993, "Port Scan", "Low", 50001, 1, 80, 60.4, "High"),
    (60, 0, "Unknown", "45.33.1.1", True, 22, "Phishing Attempt", "Medium", 100, 3, 65, 79.0, "High"),
    (100, 100, "RU", "185.220.1.1", True, 445, "Malware Detection", "Critical", 90000, 5, 100, 120.0, "High"),
]


def test_rule_and_threat_scores(spark):
    df = spark.createDataFrame(
        [c[:9] for c in CASES],
        "source_abuse_score int, dest_abuse_score int, source_whois_country string, source_ip string, "
        "external_source boolean, destination_port int, event_type string, severity string, bytes_transferred long",
    )
    factors = enrich.risk_factors(
        F.col("source_abuse_score"), F.col("source_ip"), F.col("source_whois_country"),
        F.col("destination_port"), F.col("severity"),
    )
    staged = df.withColumn("risk_factors", factors).withColumn(
        "threat_score",
        enrich.threat_score(
            F.col("source_abuse_score"), F.col("dest_abuse_score"), F.col("source_whois_country"),
            F.col("risk_factors"), F.col("severity"),
        ),
    )
    rows = triage.score_rules(staged).collect()
    for row, case in zip(sorted(rows, key=lambda r: (r["source_abuse_score"], r["event_type"], r["severity"])),
                         sorted(CASES, key=lambda c: (c[0], c[6], c[7]))):
        assert len(row["risk_factors"]) == case[9]
        assert row["threat_score"] == case[10]
        assert row["risk_points"] == case[11]
        assert row["risk_score"] == min(case[11], 100.0)
        assert row["risk_level"] == case[12]


def test_factor_order_and_case_sensitivity(spark):
    df = spark.createDataFrame([(100, "185.220.1.1", "RU", 22, "Critical"), (0, "1.1.1.1", "US", 80, "high")],
                               "a int, ip string, c string, p int, s string")
    rows = df.select(enrich.risk_factors(F.col("a"), F.col("ip"), F.col("c"), F.col("p"), F.col("s")).alias("f")).collect()
    assert rows[0]["f"] == ["High Abuse Score", "Suspicious Source IP", "High-Risk Country", "High-Risk Port", "High Severity"]
    assert rows[1]["f"] == []


def test_confidence_and_priority(spark):
    df = spark.createDataFrame(
        [(50.0, "Low", 90, "Port Scan"), (50.01, "Low", 91, "Port Scan"), (80.0, "Medium", 0, "Malware Detection"),
         (80.01, "High", None, "malware detection")],
        "risk_score double, risk_level string, source_abuse_score int, event_type string",
    )
    rows = df.select(
        triage.confidence(F.col("risk_score")).alias("c"),
        triage.priority(F.col("risk_level"), F.col("source_abuse_score"), F.col("event_type")).alias("p"),
    ).collect()
    assert [r["c"] for r in rows] == [0.5, 0.7, 0.7, 0.9]
    assert [r["p"] for r in rows] == [3, 1, 1, 1]


def test_siem_severity_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [3, 4, 6, 7, 11, 12, None]], "level int")
    got = [r[0] for r in df.select(feeds.siem_severity(F.col("level"))).collect()]
    assert got == ["low", "medium", "medium", "high", "high", "critical", "low"]


def test_endpoint_score(spark):
    df = spark.createDataFrame(
        [("notepad.exe", "", "10.0.0.1", "Network Connection"),
         ("notepad.exe", "", "unknown", "Process Creation"),
         ("PowerShell.EXE", "-WindowStyle Hidden", "", "Process Creation"),
         ("cmd.exe", "base64", "8.8.8.8", "Registry Value Set")],
        "process_name string, command_line string, destination_ip string, event_type string",
    )
    got = [r[0] for r in df.select(feeds.endpoint_risk_score(
        F.col("process_name"), F.col("command_line"), F.col("destination_ip"), F.col("event_type"))).collect()]
    assert got == [0, 20, 70, 100]
