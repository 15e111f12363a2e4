"""Summaries and distributions over triaged and processed alerts.

Every figure of a summary is computed in one aggregation (a single scan with
map-side partial aggregation); empty input gives zeros rather than nulls
where a count or percentage is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertflow.functions import net
from alertflow.operators.normalize import as_timestamp


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def triage_summary(triaged: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    high = _count_if(F.col("risk_level") == "High")
    return triaged.agg(
        total.cast("long").alias("total_alerts"),
        high.alias("high_risk_count"),
        _count_if(F.col("risk_level") == "Medium").alias("medium_risk_count"),
        _count_if(F.col("risk_level") == "Low").alias("low_risk_count"),
        F.coalesce(F.avg("risk_score"), F.lit(0.0)).cast("double").alias("avg_risk_score"),
        F.coalesce(F.try_divide(high * 100.0, total), F.lit(0.0)).cast("double").alias("high_risk_percentage"),
        _count_if((F.col("risk_level") == "High") & (F.col("priority") == 1)).alias("critical_alerts"),
    )


def response_summary(outcomes: DataFrame) -> DataFrame:
    blocked = F.array_contains(F.col("actions_taken"), "block_ip")
    return outcomes.agg(
        F.count(F.lit(1)).cast("long").alias("total_alerts_processed"),
        _count_if(F.col("action_status") == "Completed").alias("successful_actions"),
        _count_if(F.col("action_status") == "Failed").alias("failed_actions"),
        _count_if(blocked).alias("ips_blocked"),
        _count_if(F.array_contains(F.col("actions_taken"), "create_ticket")).alias("tickets_created"),
        _count_if(F.array_contains(F.col("actions_taken"), "email_alert")).alias("emails_sent"),
        F.count_distinct(F.when(blocked, F.col("source_ip"))).cast("long").alias("distinct_ips_blocked"),
    )


def operations_metrics(processed: DataFrame, as_of) -> DataFrame:
    """Dashboard figures over processed alerts that carry risk_score."""
    total = F.count(F.lit(1))
    high = _count_if(F.col("risk_level") == "High")
    return processed.agg(
        total.cast("long").alias("total_alerts"),
        high.alias("high_risk_alerts"),
        _count_if(F.col("risk_level") == "Medium").alias("medium_risk_alerts"),
        _count_if(F.col("risk_level") == "Low").alias("low_risk_alerts"),
        F.coalesce(F.bround(F.try_divide(high * 100.0, total), 1), F.lit(0.0)).cast("double").alias("high_risk_percentage"),
        _count_if(F.array_contains(F.col("actions_taken"), "create_ticket")).alias("tickets_created"),
        _count_if(F.array_contains(F.col("actions_taken"), "block_ip")).alias("ips_blocked"),
        _count_if(F.array_contains(F.col("actions_taken"), "email_alert")).alias("emails_sent"),
        F.coalesce(F.bround(F.avg("risk_score"), 1), F.lit(0.0)).cast("double").alias("avg_risk_score"),
        F.coalesce(F.bround(F.max("risk_score"), 1), F.lit(0.0)).cast("double").alias("max_risk_score"),
    ).withColumn("last_update", F.date_format(as_timestamp(as_of), "yyyy-MM-dd HH:mm:ss"))


def ranked_counts(df: DataFrame, key: str, count_name: str = "alerts", top: int | None = None) -> DataFrame:
    """Row count per key value with rank by count desc, then key asc.

    The grouped result has one row per distinct value (a handful of levels or
    statuses), so ranking it in one window is bounded work.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(key).asc())).cast("int")
    )
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked


def action_combinations(outcomes: DataFrame, top: int = 10) -> DataFrame:
    """The most common successful-action combinations ('' for none).

    Combinations are few (bounded by the playbook), and the per-combination
    counts aggregate partially before the shuffle.
    """
    combos = outcomes.select(F.array_join(F.col("actions_taken"), ", ").alias("combination"))
    return ranked_counts(combos, "combination", top=top)


def detection_response_times(processed: DataFrame) -> DataFrame:
    """Mean minutes from event time to triage and to action (microsecond exact)."""
    def minutes(later: str) -> Column:
        return (F.unix_micros(F.col(later)) - F.unix_micros(F.col("timestamp"))) / F.lit(60_000_000.0)

    return processed.agg(
        F.avg(minutes("triage_timestamp")).cast("double").alias("avg_detection_minutes"),
        F.avg(minutes("action_timestamp")).cast("double").alias("avg_response_minutes"),
    )


def source_risk_rollup(triaged: DataFrame) -> DataFrame:
    """Per source address: volume, High count, worst score, first/last seen.

    A plain grouped aggregation: partial aggregation collapses a very busy
    source inside each map task, so no task receives all of its rows.
    """
    return triaged.groupBy("source_ip").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        _count_if(F.col("risk_level") == "High").alias("high_alerts"),
        F.max("risk_score").cast("double").alias("max_risk_score"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max("source_abuse_score").cast("int").alias("source_abuse_score"),
    ).withColumn("watchlisted", net.watchlisted(F.col("source_ip")))


def technique_counts(triaged: DataFrame) -> DataFrame:
    tags = triaged.select(F.explode(F.array_distinct(F.col("mitre_tags"))).alias("technique"), "risk_level")
    return tags.groupBy("technique").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        _count_if(F.col("risk_level") == "High").alias("high_alerts"),
    )


def distinct_sources_per_level(triaged: DataFrame) -> DataFrame:
    """Distinct source addresses per risk level.

    Counted exactly in two grouped steps (distinct level-address pairs, then
    a count per level): both aggregate partially, a repeated or very busy
    source shrinks to one pair per map task, and the result is within any
    stated error of the exact count because it is exact.
    """
    pairs = triaged.select("risk_level", "source_ip").filter(F.col("source_ip").isNotNull()).distinct()
    return pairs.groupBy("risk_level").agg(F.count(F.lit(1)).cast("double").alias("approx_sources"))


def score_quantiles(triaged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile risk score per event type.

    percentile_approx merges mergeable sketches partially per task; with
    accuracy 10000 the rank error is at most n/10000, well inside 1% of n,
    and each reported value is an actual score of the group.
    """
    return triaged.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.percentile_approx("risk_score", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "event_type", "alerts",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
