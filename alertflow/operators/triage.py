"""Rule triage: seven-factor risk score, level, confidence, priority and queue rank.

Points are summed in integer tenths so the level edges (30 and 60) compare
exactly; the double columns are the tenths divided by ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow import rules
from alertflow.operators.normalize import as_timestamp
from alertflow.operators.ordering import rank_by, top_k_with_ties

# The analyst queue: priority first, then the highest score, then oldest, then id.
QUEUE_KEYS = ["priority", "risk_score", "timestamp", "id"]


def queue_order() -> list[Column]:
    return [F.col("priority").asc(), F.col("risk_score").desc(), F.col("timestamp").asc(), F.col("id").asc()]


def rule_points_tenths() -> Column:
    """The rule sum in tenths of a point (an exact integer)."""
    severity_points = F.lit(rules.RULE_SEVERITY_OTHER_POINTS * 10)
    for level, points in reversed(list(rules.RULE_SEVERITY_POINTS.items())):
        severity_points = F.when(F.col("severity") == level, F.lit(points * 10)).otherwise(severity_points)
    return (
        F.coalesce(F.col("source_abuse_score"), F.lit(0)) * 4
        + F.when(F.col("source_whois_country").isin(*rules.RULE_COUNTRIES), 200).otherwise(0)
        + F.when(F.coalesce(F.col("external_source"), F.lit(False)), 150).otherwise(0)
        + F.when(F.col("destination_port").isin(*rules.RULE_PORTS), 100).otherwise(0)
        + F.when(F.col("event_type").isin(*rules.RULE_EVENT_POINTS_10), 100)
        .when(F.col("event_type").isin(*rules.RULE_EVENT_POINTS_5), 50)
        .otherwise(0)
        + severity_points
        + F.when(F.col("bytes_transferred") > rules.RULE_LARGE_TRANSFER_BYTES, 50).otherwise(0)
    )


def level_from_tenths(tenths: Column) -> Column:
    return (
        F.when(tenths <= rules.LOW_MAX_POINTS * 10, F.lit("Low"))
        .when(tenths <= rules.MEDIUM_MAX_POINTS * 10, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def confidence(risk_score: Column) -> Column:
    return F.when(risk_score > 80, F.lit(0.9)).when(risk_score > 50, F.lit(0.7)).otherwise(F.lit(0.5))


def priority(risk_level: Column, source_abuse: Column, event_type: Column) -> Column:
    base = F.when(risk_level == "High", 1).when(risk_level == "Medium", 2).otherwise(3)
    forced = (F.coalesce(source_abuse, F.lit(0)) > 90) | F.coalesce(event_type == "Malware Detection", F.lit(False))
    return F.when(forced, F.lit(1)).otherwise(base).cast("int")


def score_rules(enriched: DataFrame) -> DataFrame:
    """Add risk_points, risk_score (capped at 100) and risk_level."""
    tenths = rule_points_tenths()
    return (
        enriched.withColumn("_tenths", tenths)
        .withColumn("risk_points", (F.col("_tenths") / F.lit(10.0)).cast("double"))
        .withColumn("risk_score", (F.least(F.col("_tenths"), F.lit(1000)) / F.lit(10.0)).cast("double"))
        .withColumn("risk_level", level_from_tenths(F.col("_tenths")))
        .drop("_tenths")
    )


def triage_rules(enriched: DataFrame, as_of, rank: bool = True) -> DataFrame:
    """Rule-triage enriched alerts: level, score, confidence, priority and,
    when rank is set, the analyst queue_rank."""
    scored = (
        score_rules(enriched)
        .drop("risk_points")
        .withColumn("triage_timestamp", as_timestamp(as_of))
        .withColumn("confidence", confidence(F.col("risk_score")))
        .withColumn("priority", priority(F.col("risk_level"), F.col("source_abuse_score"), F.col("event_type")))
    )
    if not rank:
        return scored
    return rank_by(scored, queue_order(), "queue_rank", key_columns=QUEUE_KEYS)


def queue_top(triaged: DataFrame, k: int) -> DataFrame:
    """The first k rows of the analyst queue (exact ties at the cut kept),
    without ranking the whole table."""
    return top_k_with_ties(triaged, queue_order(), QUEUE_KEYS, k, "queue_rank")
