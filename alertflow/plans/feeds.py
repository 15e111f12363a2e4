"""Feed jobs: SIEM pages and endpoint lines to alerts, cases and observables,
and triage of alerts from every source together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow import schemas
from alertflow.operators import cases, enrich, feeds, intel, normalize, triage
from alertflow.plans.alerts import RUN_AS_OF, AlertStages, use_utc
from alertflow.sources.tables import read_optional_table, read_table, spread


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, "siem_pages"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, "endpoint_lines"))


# ---------------------------------------------------------------- SIEM


def siem_page_scan(spark, folder):
    """One row per affected item of every parseable SIEM page."""
    return feeds.scan_siem_pages(_pages(spark, folder))


def siem_page_failures(spark, folder):
    """SIEM pages whose body does not parse, with the reason."""
    return feeds.siem_page_failures(_pages(spark, folder))


def siem_flatten(spark, folder, as_of=RUN_AS_OF):
    """SIEM items in the feed's 10-column alert shape."""
    return feeds.flatten_siem(feeds.scan_siem_pages(_pages(spark, folder)), as_of)


def siem_high_level_alerts(spark, folder, min_level: int = 7):
    return feeds.high_level_items(feeds.scan_siem_pages(_pages(spark, folder)), min_level)


def latest_feed_alerts(spark, folder, n: int = 100, as_of=RUN_AS_OF):
    """The newest n flattened SIEM alerts, newest first.

    A distributed top-n (TakeOrderedAndProject keeps n rows per task), then a
    rank over those n rows only.
    """
    flat = feeds.flatten_siem(feeds.scan_siem_pages(_pages(spark, folder)), as_of)
    order = [F.col("timestamp").desc(), F.col("id").asc(), F.col("page_id").asc(), F.col("item_pos").asc()]
    top = flat.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "timestamp", "event_type", "severity", "source_ip", "page_id", "item_pos",
    )


def feed_case_run(spark, folder, as_of=RUN_AS_OF, min_level: int = 7):
    """Cases for SIEM alerts of level 7 or more (one per distinct raw item)."""
    items = feeds.scan_siem_pages(_pages(spark, folder))
    return cases.feed_cases(items, as_of, min_level).select("case_id", "alert_id", "title", "severity", "tlp", "tags")


def case_observables(spark, folder, as_of=RUN_AS_OF, min_level: int = 7):
    """Source and destination IP observables of the feed cases."""
    items = feeds.scan_siem_pages(_pages(spark, folder))
    return cases.case_observables(cases.feed_cases(items, as_of, min_level))


# ---------------------------------------------------------------- endpoint


def endpoint_flatten(spark, folder, as_of=RUN_AS_OF):
    return feeds.flatten_endpoint(_lines(spark, folder), as_of)


def endpoint_risk_score(spark, folder, as_of=RUN_AS_OF):
    return feeds.score_endpoint(feeds.flatten_endpoint(_lines(spark, folder), as_of)).select(
        "line_id", "endpoint_risk_score"
    )


def endpoint_alert_ingest(spark, folder, as_of=RUN_AS_OF):
    """Endpoint alerts with scores; unreadable lines go to endpoint_unreadable."""
    return feeds.score_endpoint(feeds.flatten_endpoint(_lines(spark, folder), as_of))


def endpoint_unreadable(spark, folder):
    """The side table of endpoint lines that could not be read, with reasons."""
    return feeds.unreadable_endpoint_lines(_lines(spark, folder))


# ---------------------------------------------------------------- all sources


def multi_source_alerts(spark: SparkSession, folder: str, as_of=RUN_AS_OF) -> DataFrame:
    """Canonical alerts from exports, SIEM pages and endpoint lines, with
    origin. An absent source table contributes no rows."""
    use_utc(spark)
    records = read_optional_table(spark, folder, "alert_records")
    export = normalize.normalize_alerts(records, as_of).withColumn("origin", F.lit("export"))
    return export.unionByName(feed_alerts(spark, folder, as_of)).select(*schemas.CANONICAL_COLUMNS, "origin")


def feed_alerts(spark: SparkSession, folder: str, as_of=RUN_AS_OF) -> DataFrame:
    """Canonical alerts from SIEM pages and endpoint lines, with origin."""
    pages = read_optional_table(spark, folder, "siem_pages")
    siem = feeds.conform_siem(feeds.flatten_siem(feeds.scan_siem_pages(pages), as_of)).withColumn(
        "origin", F.lit("siem")
    )
    lines = read_optional_table(spark, folder, "endpoint_lines")
    endpoint = feeds.conform_endpoint(feeds.flatten_endpoint(lines, as_of)).withColumn(
        "origin", F.lit("endpoint")
    )
    return siem.unionByName(endpoint)


def multi_source_ingest(spark, folder, as_of=RUN_AS_OF):
    """One 13-column alert table (plus origin) from every source, duplicates kept."""
    return multi_source_alerts(spark, folder, as_of)


def all_source_triage(spark, folder, as_of=RUN_AS_OF):
    """Rule-triage alerts from every source and count them by origin and level."""
    alerts = multi_source_alerts(spark, folder, as_of)
    feed = read_table(spark, folder, "net_intel")
    # Both enrichment joins read the lookup (one row per distinct address): compute it once.
    lookup = intel.address_intel(intel.distinct_alert_addresses(alerts), intel.intel_networks(feed)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    enriched = enrich.enrich_with_lookup(alerts, lookup, extra_columns=["origin"])
    scored = triage.triage_rules(enriched, as_of, rank=False)
    return scored.groupBy("origin", "risk_level").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.sum(F.when(F.col("priority") == 1, 1).otherwise(0)).cast("long").alias("high_priority"),
        F.avg("risk_score").cast("double").alias("mean_risk_score"),
    )


# ---------------------------------------------------------------- alert cases


def alert_case_records(spark, folder, as_of=RUN_AS_OF):
    """Cases for distinct processed alerts of high/critical severity and level."""
    return cases.alert_cases(AlertStages(spark, folder, as_of).scored)


def case_writeback(spark, folder, as_of=RUN_AS_OF):
    """Processed alerts with their case id (null without a case)."""
    stages = AlertStages(spark, folder, as_of)
    alert_cases = cases.alert_cases(stages.scored)
    return cases.write_back_cases(stages.processed, alert_cases).select(
        "id", "risk_level", "severity", "has_case", "case_id"
    )
