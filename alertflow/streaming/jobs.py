"""Structured Streaming versions of the alert, blocklist, model and case jobs.

Enrichment needs the distinct addresses of a batch and block ownership needs
an ordering, neither of which a streaming plan can express, so the per-batch
work runs in foreachBatch on ordinary DataFrames. Exactly-once results come
from two rules:

* every sink write of batch b overwrites only the partition batch_id=b
  (dynamic partition overwrite), so a replayed batch rewrites the same rows;
* state read by batch b (the blocklist, cases already opened) only includes
  partitions with batch_id < b, so a replay never sees its own output.

The stream source's offsets live in the checkpoint folder; a restart resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.operators import cases, enrich, feeds, intel, normalize, respond, triage
from alertflow.operators import model as risk_model
from alertflow.plans.alerts import DEFAULT_RECIPIENTS, RUN_AS_OF, use_utc
from alertflow.plans.model import alert_scorer
from alertflow.session import run_folder
from alertflow.sources.tables import read_table, spread_rows, stream_table

RUN_STATS_SCHEMA = "run_id string, run_time timestamp, alerts_processed bigint, failed boolean"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's partition. An empty batch still leaves a file with
    the columns, so the table can be read before any batch has rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before batch_id (empty if none yet)."""
    try:
        table = spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
    return table.filter(F.col("batch_id") < batch_id)


def alert_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """alert_records read as a stream (files in arrival order)."""
    return stream_table(spark, folder, "alert_records", max_files_per_trigger)


def _feed_networks(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned feed, kept for all batches of a run."""
    return intel.intel_networks(read_table(spark, folder, "net_intel")).persist()


def _score_batch(batch: DataFrame, networks: DataFrame, as_of):
    parsed = normalize.parse_records(spread_rows(batch), as_of)
    normalized = normalize.canonical_from_parsed(parsed)
    lookup = intel.address_intel(intel.record_addresses(normalize.conform_raw(batch)), networks)
    lookup = lookup.persist()
    enriched = enrich.enrich_with_lookup(normalized, lookup)
    return parsed, enriched, lookup


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_alert_stream(spark: SparkSession, folder: str, out_root: str, as_of=RUN_AS_OF,
                     playbook: dict | None = None, max_files_per_trigger: int | None = None,
                     recipients=DEFAULT_RECIPIENTS, model_path: str | None = None) -> None:
    """Process alert_records as a stream into out_root until drained.

    Alerts are scored by the rules, or by the saved risk model at ``model_path``.
    Tables written per batch: rejects, processed, blocklist_new, audit,
    alert_log, monitoring, outbox, tickets, quarantine, run_stats (one row
    per batch, the batch id as run id) and batch_stats (what came in and what
    became of it). An attempt that fails leaves a row in batch_errors.
    """
    use_utc(spark)
    scorer = alert_scorer(model_path)
    networks = _feed_networks(spark, folder)
    prior_blocks = read_table(spark, folder, "prior_blocks")
    block_schema = "ip string, alert_id string, blocked_timestamp timestamp, rule string, reason string, batch_id long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            process(batch, batch_id)
        except Exception as error:
            failure = batch.sparkSession.createDataFrame([(type(error).__name__,)], "error string").withColumn("failed_at", F.current_timestamp())
            failure.write.mode("append").parquet(f"{out_root}/batch_errors/batch_id={batch_id}")
            raise

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed, enriched, lookup = _score_batch(batch, networks, as_of)
        parsed = parsed.persist()
        _write_batch(normalize.rejects_from_parsed(parsed), f"{out_root}/rejects", batch_id)
        # Block decisions and outcomes both read the scored batch and the owners of new blocks: work them out once.
        scored = scorer(enriched, as_of, rank=False).withColumn("alert_key", normalize.alert_key()).persist()
        earlier_blocks = _earlier(session, f"{out_root}/blocklist_new", batch_id, block_schema).select(
            "ip", "alert_id", F.date_format("blocked_timestamp", "yyyy-MM-dd HH:mm:ss").alias("blocked_timestamp"),
            "rule", "reason",
        )
        blocklist = prior_blocks.unionByName(earlier_blocks)
        owners = respond.block_owners(scored, blocklist, playbook).persist()
        _write_batch(respond.block_decisions(scored, blocklist, as_of, playbook, owners), f"{out_root}/blocklist_new", batch_id)
        outcomes = respond.alert_outcomes(scored, blocklist, as_of, playbook, keep_columns=True, owners=owners)
        # All tables below read this one, and a batch is bounded: a few files for each core hold it.
        _write_batch(outcomes.coalesce(3 * session.sparkContext.defaultParallelism), f"{out_root}/processed", batch_id)
        for kept in (owners, scored, lookup, parsed):
            kept.unpersist()
        processed = session.read.parquet(f"{out_root}/processed").filter(F.col("batch_id") == batch_id).drop("batch_id")
        response_tables = {
            "audit": respond.action_audit(processed, as_of),
            "alert_log": respond.alert_log_lines(processed, as_of, playbook),
            "monitoring": respond.monitoring_queue(processed, as_of, playbook),
            "outbox": respond.notification_outbox(processed, as_of, list(recipients), playbook),
            "tickets": respond.incident_tickets(processed, as_of, playbook),
            "quarantine": respond.quarantine_list(processed, as_of, playbook),
        }
        for name, table in response_tables.items():
            _write_batch(table, f"{out_root}/{name}", batch_id)
        processed_rows = processed.count()
        _write_batch(
            session.createDataFrame([(str(batch_id), None, processed_rows, False)], RUN_STATS_SCHEMA)
            .withColumn("run_time", F.current_timestamp()),
            f"{out_root}/run_stats",
            batch_id,
        )
        received = batch.agg(F.current_timestamp().alias("run_time"), F.min("received_at").alias("first_received"),
                             F.max("received_at").alias("last_received"), F.count(F.lit(1)).alias("alerts_in"))
        processed_count = F.lit(processed_rows).cast("long")
        _write_batch(received.filter("alerts_in > 0").withColumns({"rejected": F.col("alerts_in") - processed_count, "processed": processed_count}),
                     f"{out_root}/batch_stats", batch_id)

    try:
        _run(alert_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(handle), f"{out_root}/_checkpoint")
    finally:
        networks.unpersist()


def stream_result(spark: SparkSession, out_root: str) -> DataFrame:
    processed = spark.read.parquet(f"{out_root}/processed")
    return processed.select(
        "id", "timestamp", "source_ip", "risk_level", "risk_score", "priority",
        F.array_join(F.col("actions_taken"), ", ").alias("actions_taken"), "action_status",
    )


def batch_statistics(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per micro-batch that held records. A replayed batch replaces its
    row; errors counts its attempts that failed."""
    errors = _earlier(spark, f"{out_root}/batch_errors", 2**62, "batch_id long").groupBy("batch_id").agg(F.count(F.lit(1)).alias("errors"))
    return spark.read.parquet(f"{out_root}/batch_stats").withColumn("batch_id", F.col("batch_id").cast("long")).join(
        errors.withColumn("batch_id", F.col("batch_id").cast("long")), "batch_id", "left").select(
        "batch_id", "run_time", "first_received", "last_received", "alerts_in", "rejected", "processed",
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"))


def stream_blocklist_table(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """The durable blocklist after the stream: prior rows plus every batch's new rows."""
    prior = read_table(spark, folder, "prior_blocks")
    new_rows = spark.read.parquet(f"{out_root}/blocklist_new").drop("batch_id")
    return respond.merge_blocklist(prior, new_rows).select("ip", "alert_id", "reason", "origin")


def run_level_count_stream(spark: SparkSession, folder: str, out_root: str, as_of=RUN_AS_OF,
                           max_files_per_trigger: int | None = None) -> None:
    """Per-batch level counts, written idempotently; running totals are their sum."""
    use_utc(spark)
    networks = _feed_networks(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, enriched, lookup = _score_batch(batch, networks, as_of)
        counts = triage.score_rules(enriched).groupBy("risk_level").agg(F.count(F.lit(1)).cast("long").alias("alerts"))
        _write_batch(counts, f"{out_root}/level_counts", batch_id)
        lookup.unpersist()

    try:
        _run(alert_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(handle), f"{out_root}/_checkpoint")
    finally:
        networks.unpersist()


def running_level_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/level_counts").groupBy("risk_level").agg(
        F.sum("alerts").cast("long").alias("alerts")
    )


def run_model_stream(spark: SparkSession, folder: str, out_root: str, model_path: str, as_of=RUN_AS_OF,
                     max_files_per_trigger: int | None = None) -> None:
    """Score arriving alerts with a saved model (loaded once for the run)."""
    use_utc(spark)
    networks = _feed_networks(spark, folder)
    model = risk_model.load(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, enriched, lookup = _score_batch(batch, networks, as_of)
        predictions = risk_model.predict(model, enriched).select("id", "predicted_level", "model_score")
        _write_batch(predictions, f"{out_root}/predictions", batch_id)
        lookup.unpersist()

    try:
        _run(alert_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(handle), f"{out_root}/_checkpoint")
    finally:
        networks.unpersist()


def run_siem_case_stream(spark: SparkSession, folder: str, out_root: str, as_of=RUN_AS_OF,
                         min_level: int = 7, max_files_per_trigger: int | None = None) -> None:
    """Open feed cases as SIEM pages arrive; an item seen in an earlier batch
    opens no second case. Unparseable pages are written to page_failures."""
    use_utc(spark)
    case_schema = ("case_id string, alert_id string, title string, severity int, tlp int, tags array<string>, "
                   "source_ip string, destination_ip string, batch_id long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _write_batch(feeds.siem_page_failures(batch), f"{out_root}/page_failures", batch_id)
        new_cases = cases.feed_cases(feeds.scan_siem_pages(batch), as_of, min_level)
        fresh = cases.unopened_cases(new_cases, _earlier(session, f"{out_root}/cases", batch_id, case_schema))
        _write_batch(fresh, f"{out_root}/cases", batch_id)
        written = session.read.parquet(f"{out_root}/cases").filter(F.col("batch_id") == batch_id).drop("batch_id")
        _write_batch(cases.case_observables(written), f"{out_root}/observables", batch_id)

    stream = stream_table(spark, folder, "siem_pages", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(handle), f"{out_root}/_checkpoint")


# ---------------------------------------------------------------- registered jobs


def alert_stream_run(spark, folder, as_of=RUN_AS_OF):
    """Drain alert_records as a stream; per-alert levels, actions and status."""
    out_root = run_folder(spark, "alert-stream")
    run_alert_stream(spark, folder, out_root, as_of)
    return stream_result(spark, out_root)


def stream_blocklist(spark, folder, as_of=RUN_AS_OF):
    """The blocklist maintained by the alert stream."""
    out_root = run_folder(spark, "alert-stream")
    run_alert_stream(spark, folder, out_root, as_of)
    return stream_blocklist_table(spark, folder, out_root)


def stream_level_counts(spark, folder, as_of=RUN_AS_OF):
    out_root = run_folder(spark, "level-stream")
    run_level_count_stream(spark, folder, out_root, as_of)
    return running_level_counts(spark, out_root)


def stream_run_statistics(spark, folder, as_of=RUN_AS_OF):
    """What came into each micro-batch of the alert stream, and what became of it."""
    out_root = run_folder(spark, "alert-stream")
    run_alert_stream(spark, folder, out_root, as_of)
    return batch_statistics(spark, out_root)


def stream_model_triage(spark, folder, model_path: str, as_of=RUN_AS_OF):
    """Scores of streamed alerts by the saved model at a path."""
    out_root = run_folder(spark, "model-stream")
    run_model_stream(spark, folder, out_root, model_path, as_of)
    return spark.read.parquet(f"{out_root}/predictions").drop("batch_id")


def siem_case_stream(spark, folder, as_of=RUN_AS_OF):
    out_root = run_folder(spark, "case-stream")
    run_siem_case_stream(spark, folder, out_root, as_of)
    return spark.read.parquet(f"{out_root}/cases").select("case_id", "alert_id", "title", "severity", "tlp", "tags")


def stream_run_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Run statistics of a stream: one row per batch, replays counted once."""
    from alertflow.plans.runs import run_report

    return run_report(spark, f"{out_root}/run_stats")

