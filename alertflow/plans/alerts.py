"""Alert jobs over one folder of input tables.

Each public function takes (spark, folder) plus keyword parameters and returns
a DataFrame; nothing is collected. `AlertStages` builds the stage tables of one
run lazily so a job only plans the stages it needs.

The run time `as_of` fills absent event times and stamps triage, actions and
response records. Jobs default to RUN_AS_OF so that reruns give identical
tables; schedulers pass the real run time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.functions import net
from alertflow.operators import enrich, intel, metrics, normalize, respond, triage
from alertflow.sources.tables import read_table, spread, table_state

# Default run time of the registered jobs (just after the alert span ends).
RUN_AS_OF = "2025-07-01 00:00:00"
DEFAULT_RECIPIENTS = ("soc-team@example.com",)


def use_utc(spark: SparkSession) -> None:
    """Jobs render and read times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class AlertStages:
    """Lazily built stage tables of one alert run over a folder.

    Stage plans are reused by later jobs of the same session on the same
    folder and run time while the folder's files stay as they are. The only data kept is the address lookup (one row
    per distinct address), which both enrichment joins read.
    """

    _plans: dict = {}

    def __new__(cls, spark: SparkSession, folder: str, as_of=RUN_AS_OF, playbook: dict | None = None,
                records: DataFrame | None = None):
        if records is not None or playbook is not None:
            return super().__new__(cls)
        key = (spark.sparkContext.applicationId, id(spark), folder, str(as_of), table_state(spark, folder))
        if key not in cls._plans:
            cls._plans[key] = super().__new__(cls)
        return cls._plans[key]

    def __init__(self, spark: SparkSession, folder: str, as_of=RUN_AS_OF, playbook: dict | None = None,
                 records: DataFrame | None = None):
        use_utc(spark)
        if getattr(self, "_ready", False):
            return
        self._ready = True
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.playbook = playbook
        self._records = records

    @cached_property
    def records(self) -> DataFrame:
        if self._records is not None:
            return self._records
        return spread(read_table(self.spark, self.folder, "alert_records"))

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "net_intel")

    @cached_property
    def prior_blocks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "prior_blocks")

    @cached_property
    def parsed(self) -> DataFrame:
        return normalize.parse_records(self.records, self.as_of)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize.canonical_from_parsed(self.parsed)

    @cached_property
    def rejects(self) -> DataFrame:
        return normalize.rejects_from_parsed(self.parsed)

    @cached_property
    def networks(self) -> DataFrame:
        return intel.intel_networks(self.feed)

    @cached_property
    def lookup(self) -> DataFrame:
        return intel.address_intel(intel.distinct_alert_addresses(self.normalized), self.networks)

    @cached_property
    def enrich_lookup(self) -> DataFrame:
        """Address lookup over every address the raw records can yield.

        Both enrichment joins (source and destination) read it, so it is
        persisted: one row per distinct address, computed once.
        """
        lookup = intel.address_intel(intel.record_addresses(normalize.conform_raw(self.records)), self.networks)
        return lookup.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_with_lookup(self.normalized, self.enrich_lookup)

    @cached_property
    def scored(self) -> DataFrame:
        """Triaged rows without the queue rank (no global ordering needed)."""
        return triage.triage_rules(self.enriched, self.as_of, rank=False)

    @cached_property
    def triaged(self) -> DataFrame:
        """Triaged rows with queue_rank."""
        return triage.triage_rules(self.enriched, self.as_of, rank=True)

    @cached_property
    def processed(self) -> DataFrame:
        """Outcomes with all triaged columns carried (the processed stage)."""
        return respond.alert_outcomes(self.scored, self.prior_blocks, self.as_of, self.playbook, keep_columns=True)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.processed.select(
            "id", "risk_level", "source_ip", "actions_taken", "block_outcome", "action_status", "action_timestamp"
        )


TRIAGED_COLUMNS = [
    "id", "timestamp", "source_ip", "destination_ip", "event_type", "severity", "source_abuse_score",
    "source_whois_country", "risk_factors", "mitre_tags", "threat_score", "risk_level", "risk_score",
    "triage_timestamp", "confidence", "priority", "queue_rank",
]


# ---------------------------------------------------------------- ingest


def alert_normalize(spark, folder, as_of=RUN_AS_OF):
    """Canonical 13-column alerts for every parseable record."""
    return AlertStages(spark, folder, as_of).normalized


def alert_rejects(spark, folder, as_of=RUN_AS_OF):
    """Records with a present but unparseable time, port or byte count."""
    return AlertStages(spark, folder, as_of).rejects


def event_time_parse(spark, folder, as_of=RUN_AS_OF):
    """Every distinct event-time text with its status and UTC value."""
    stages = AlertStages(spark, folder, as_of)
    return normalize.event_time_texts(stages.records, as_of)


def alert_key_dedup(spark, folder, as_of=RUN_AS_OF):
    """One row per distinct canonical alert with its content key and copies."""
    return normalize.dedup_alerts(AlertStages(spark, folder, as_of).normalized)


def alert_timeline(spark, folder, as_of=RUN_AS_OF):
    """Canonical alerts in event-time order with a stable position."""
    return normalize.timeline(AlertStages(spark, folder, as_of).normalized)


# ---------------------------------------------------------------- addresses


def address_classify(spark, folder, as_of=RUN_AS_OF):
    """Each distinct alert address text: version (4, 6 or null) and privacy."""
    addresses = intel.distinct_alert_addresses(AlertStages(spark, folder, as_of).normalized)
    return net.classify_distinct(addresses, "address").select("address", "version", "is_private")


def traffic_direction(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).enriched.select(
        "id", "source_ip", "destination_ip", "external_source", "external_dest", "is_internal_traffic"
    )


def watchlist_match(spark, folder, as_of=RUN_AS_OF):
    """Alerts flagged when the source text contains a watchlisted fragment."""
    return AlertStages(spark, folder, as_of).normalized.select(
        "id", "source_ip", net.watchlisted(F.col("source_ip")).alias("watchlisted")
    )


def block_exemption(spark, folder, as_of=RUN_AS_OF):
    """Each distinct source text and whether the block action must skip it."""
    sources = AlertStages(spark, folder, as_of).normalized.select("source_ip").distinct()
    return sources.select("source_ip", net.block_exempt(F.col("source_ip")).alias("block_exempt"))


def resolver_allowlist(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).normalized.select(
        "id", "source_ip", "destination_ip",
        net.allowlisted(F.col("source_ip")).alias("source_allowlisted"),
        net.allowlisted(F.col("destination_ip")).alias("dest_allowlisted"),
    )


def intel_feed_clean(spark, folder):
    """One valid row per network of the ownership and reputation feed."""
    use_utc(spark)
    return intel.clean_intel_feed(read_table(spark, folder, "net_intel"))


def intel_feed_rejects(spark, folder):
    """Malformed rows of the ownership and reputation feed, with the reason."""
    use_utc(spark)
    return intel.malformed_intel_rows(read_table(spark, folder, "net_intel"))


def enrichment_misses(spark, folder, as_of=RUN_AS_OF):
    """Public alert addresses that no feed network covers; as sources they earn
    risk points for their unknown country."""
    stages = AlertStages(spark, folder, as_of)
    return intel.uncovered_addresses(stages.normalized, stages.lookup)


def ip_ownership_lookup(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).lookup.select("address", "org", "country", "asn", "network")


def ip_reputation_lookup(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).lookup.select("address", "abuse_score", "matched_network")


# ---------------------------------------------------------------- enrichment


def technique_tags(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).normalized.select(
        "id", "event_type", enrich.technique_tags(F.col("event_type")).alias("mitre_tags")
    )


def risk_factor_list(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).enriched.select("id", "source_ip", "risk_factors")


def threat_score(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).enriched.select("id", "source_ip", "threat_score")


def alert_enrich(spark, folder, as_of=RUN_AS_OF):
    """Canonical alerts widened with the 14 enrichment columns."""
    return AlertStages(spark, folder, as_of).enriched


# ---------------------------------------------------------------- triage


def rule_risk_score(spark, folder, as_of=RUN_AS_OF):
    scored = triage.score_rules(AlertStages(spark, folder, as_of).enriched)
    return scored.select("id", "source_ip", "risk_points", "risk_score", "risk_level")


def confidence_tier(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).scored.select("id", "risk_score", "confidence")


def alert_priority(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).scored.select(
        "id", "risk_level", "source_abuse_score", "event_type", "priority"
    )


def alert_triage_rules(spark, folder, as_of=RUN_AS_OF):
    """All enriched alerts, rule-triaged and ranked into the analyst queue."""
    return AlertStages(spark, folder, as_of).triaged.select(*TRIAGED_COLUMNS)


def analyst_queue_top100(spark, folder, as_of=RUN_AS_OF, k: int = 100):
    """Which alerts an analyst should look at first, and why."""
    top = triage.queue_top(AlertStages(spark, folder, as_of).scored, k)
    return top.select(
        "id", "timestamp", "source_ip", "event_type", "mitre_tags", "risk_factors", "threat_score",
        "risk_score", "risk_level", "priority", "queue_rank",
    )


def top_high_alerts(spark, folder, as_of=RUN_AS_OF, k: int = 5):
    """The first k High alerts of the analyst queue."""
    high = AlertStages(spark, folder, as_of).scored.filter(F.col("risk_level") == "High")
    top = triage.queue_top(high, k).withColumnRenamed("queue_rank", "high_rank")
    return top.select("high_rank", "id", "timestamp", "source_ip", "event_type", "risk_score", "priority")


def stage_view(spark, folder, stage: str = "triaged", n: int = 100, as_of=RUN_AS_OF):
    """The first n rows of a stage, times as text, for a dashboard table."""
    stages = AlertStages(spark, folder, as_of)
    columns = ["position", "id", "timestamp_text", "source_ip", "event_type", "severity", "risk_level"]
    text = F.date_format(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss").alias("timestamp_text")
    if stage in ("normalized", "enriched"):
        from alertflow.operators.ordering import top_k_with_ties

        order = [F.col("timestamp").asc(), F.col("id").asc()]
        top = top_k_with_ties(stages.normalized, order, ["timestamp", "id"], n, "position")
        rows = top.select(
            "position", "id", text, "source_ip", "event_type", "severity",
            F.lit(None).cast("string").alias("risk_level"),
        )
    elif stage in ("triaged", "processed"):
        top = triage.queue_top(stages.scored, n).withColumnRenamed("queue_rank", "position")
        rows = top.select("position", "id", text, "source_ip", "event_type", "severity", "risk_level")
    else:
        return spark.createDataFrame([], "stage string, position bigint, id string, timestamp_text string, "
                                         "source_ip string, event_type string, severity string, risk_level string")
    return rows.select(F.lit(stage).alias("stage"), *columns)


# ---------------------------------------------------------------- reports


def triage_summary(spark, folder, as_of=RUN_AS_OF):
    return metrics.triage_summary(AlertStages(spark, folder, as_of).scored)


def risk_level_counts(spark, folder, as_of=RUN_AS_OF):
    return metrics.ranked_counts(AlertStages(spark, folder, as_of).scored, "risk_level")


def source_risk_rollup(spark, folder, as_of=RUN_AS_OF):
    return metrics.source_risk_rollup(AlertStages(spark, folder, as_of).scored)


def technique_counts(spark, folder, as_of=RUN_AS_OF):
    return metrics.technique_counts(AlertStages(spark, folder, as_of).scored)


def distinct_sources_approx(spark, folder, as_of=RUN_AS_OF):
    return metrics.distinct_sources_per_level(AlertStages(spark, folder, as_of).scored)


def risk_score_quantiles_approx(spark, folder, as_of=RUN_AS_OF):
    return metrics.score_quantiles(AlertStages(spark, folder, as_of).scored)


# ---------------------------------------------------------------- response


def playbook_expand(spark, folder, as_of=RUN_AS_OF, playbook: dict | None = None):
    return respond.expand_playbook(AlertStages(spark, folder, as_of).scored, playbook)


def block_decisions(spark, folder, as_of=RUN_AS_OF):
    """New blocklist rows, one per eligible source not blocked before."""
    stages = AlertStages(spark, folder, as_of)
    return respond.block_decisions(stages.scored, stages.prior_blocks, as_of)


def blocklist_merge(spark, folder, as_of=RUN_AS_OF):
    """The durable blocklist after this run: prior rows plus new blocks."""
    stages = AlertStages(spark, folder, as_of)
    new_blocks = respond.block_decisions(stages.scored, stages.prior_blocks, as_of)
    return respond.merge_blocklist(stages.prior_blocks, new_blocks)


def alert_outcomes(spark, folder, as_of=RUN_AS_OF):
    return AlertStages(spark, folder, as_of).outcomes


def action_audit(spark, folder, as_of=RUN_AS_OF):
    return respond.action_audit(AlertStages(spark, folder, as_of).processed, as_of)


def alert_log_lines(spark, folder, as_of=RUN_AS_OF):
    return respond.alert_log_lines(AlertStages(spark, folder, as_of).scored, as_of)


def monitoring_queue(spark, folder, as_of=RUN_AS_OF):
    return respond.monitoring_queue(AlertStages(spark, folder, as_of).scored, as_of)


def notification_outbox(spark, folder, as_of=RUN_AS_OF, recipients=DEFAULT_RECIPIENTS):
    return respond.notification_outbox(AlertStages(spark, folder, as_of).scored, as_of, list(recipients))


def incident_tickets(spark, folder, as_of=RUN_AS_OF):
    return respond.incident_tickets(AlertStages(spark, folder, as_of).scored, as_of)


def quarantine_list(spark, folder, as_of=RUN_AS_OF, levels=()):
    """Destination hosts to quarantine for the given levels (none by default)."""
    playbook = respond.playbook_with_quarantine(levels)
    return respond.quarantine_list(AlertStages(spark, folder, as_of).scored, as_of, playbook)


def response_summary(spark, folder, as_of=RUN_AS_OF):
    return metrics.response_summary(AlertStages(spark, folder, as_of).outcomes)


def operations_metrics(spark, folder, as_of=RUN_AS_OF):
    return metrics.operations_metrics(AlertStages(spark, folder, as_of).processed, as_of)


def action_status_counts(spark, folder, as_of=RUN_AS_OF):
    return metrics.ranked_counts(AlertStages(spark, folder, as_of).outcomes, "action_status")


def action_combination_top10(spark, folder, as_of=RUN_AS_OF):
    return metrics.action_combinations(AlertStages(spark, folder, as_of).outcomes, top=10)


def detection_response_times(spark, folder, as_of=RUN_AS_OF, triage_time=None, action_time=None):
    """Mean minutes to triage and to action; both happen at as_of unless their times are given."""
    processed = AlertStages(spark, folder, as_of).processed
    given = {"triage_timestamp": triage_time, "action_timestamp": action_time}
    return metrics.detection_response_times(processed.withColumns(
        {name: normalize.as_timestamp(value) for name, value in given.items() if value is not None}))
