"""The batch alert job: ingest, enrich, rule-triage and respond, writing every
stage and response table, then report the run.

Layout under the output root (all Parquet unless noted); each table has one
run_id=<run>/ partition per run:

    records/                                                  normalized alerts and rejects (one parse)
    enriched/, triaged/, processed/                           stage tables
    audit/, alert_log/, monitoring/, outbox/, tickets/,
    quarantine/, summary/                                     response tables and the run's summary
    blocklist/, cases/, observables/                          lasting tables: rows that no earlier run has
    merged_blocklist/                                         the whole blocklist after the run
    exports/run=<run time>/                                   processed alerts as headed CSV
    run_stats/                                                one row per run

Each stage is written once and read back for the next, so the lineage of a
stage never reaches further than the previous table, and a lost executor
only recomputes from the last written stage. A run writes its own run_id
partitions; a failed run never touches earlier runs' files.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.operators import cases, enrich, intel, normalize, respond
from alertflow.operators.normalize import as_timestamp
from alertflow.plans.alerts import DEFAULT_RECIPIENTS, RUN_AS_OF, AlertStages, use_utc
from alertflow.plans.model import alert_scorer
from alertflow.session import run_folder
from alertflow.sources.run_tables import RunTables
from alertflow.sources.tables import read_table, spread

BLOCK_SCHEMA = "ip string, alert_id string, blocked_timestamp timestamp, rule string, reason string"


def blocks_before(tables: RunTables, prior_blocks: DataFrame) -> DataFrame:
    """The blocklist as this run finds it: the given one and the blocks of earlier runs."""
    return prior_blocks.unionByName(tables.earlier("blocklist", BLOCK_SCHEMA).select(
        "ip", "alert_id", F.date_format("blocked_timestamp", "yyyy-MM-dd HH:mm:ss").alias("blocked_timestamp"), "rule", "reason"))


def run_time_text(as_of) -> str:
    text = str(as_of)
    return text.replace(" ", "T").replace(":", "-")


def export_csv(processed: DataFrame, folder: str, run: Column | None = None) -> None:
    """Write processed alerts as headed CSV; lists are comma-joined text and
    an empty factor list reads 'None'. Quotes are doubled (RFC 4180) and
    blanks around values are kept, so any text reads back unchanged. With
    ``run``, each of its values gets a folder of its own, replaced if it exists."""
    rendered = processed.select(
        "id",
        F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        "source_ip",
        "event_type",
        "risk_level",
        F.col("risk_score").cast("string").alias("risk_score"),
        F.col("priority").cast("string").alias("priority"),
        F.array_join(F.col("mitre_tags"), ", ").alias("mitre_tags"),
        F.when(F.size(F.col("risk_factors")) > 0, F.array_join(F.col("risk_factors"), ", "))
        .otherwise(F.lit("None"))
        .alias("risk_factors"),
        F.array_join(F.col("actions_taken"), ", ").alias("actions_taken"),
        "action_status",
        *([run.alias("run")] if run is not None else []),
    )
    (
        rendered.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if run is None else "dynamic")
        .partitionBy(*([] if run is None else ["run"]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


EXPORT_COLUMNS = [
    "id", "timestamp", "source_ip", "event_type", "risk_level", "risk_score", "priority", "mitre_tags",
    "risk_factors", "actions_taken", "action_status",
]


def read_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export folder back by header name. The export never writes a
    null, so an empty cell is the empty string."""
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS)
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return raw.select(
        *[
            F.col(c).cast("double").alias(c) if c == "risk_score"
            else F.col(c).cast("int").alias(c) if c == "priority"
            else F.coalesce(F.col(c), F.lit("")).alias(c)
            for c in EXPORT_COLUMNS
        ]
    )


def run_alert_batch(spark: SparkSession, folder: str, out_root: str, as_of=RUN_AS_OF,
                    playbook: dict | None = None, recipients=DEFAULT_RECIPIENTS,
                    quarantine_levels=(), model_path: str | None = None) -> DataFrame:
    """Run the whole batch job over one folder of tables; returns the summary row.

    Alerts are scored by the rules, or by the saved risk model at ``model_path``.

    A run is named by its run time. Running it again, after a failure for
    example, replaces its own rows and no others, and blocks of earlier runs in
    the same output folder are honoured.
    """
    def work(tables: RunTables) -> tuple[DataFrame, int]:
        summary = _batch(tables, folder, as_of, playbook, recipients, quarantine_levels, model_path)
        return summary, summary.first()["processed"]

    return recorded_run(spark, out_root, as_of, work)


def recorded_run(spark: SparkSession, out_root: str, as_of, work) -> DataFrame:
    """Do a run's work (a function of its tables) and add its row to the run statistics, also if it fails.

    ``work`` returns the run's result and how many alerts it processed. A
    repeated run replaces its row; that of a failed attempt stays beside it.
    """
    use_utc(spark)
    tables = RunTables(spark, out_root, f"run-{run_time_text(as_of)}")

    def record(alerts: int, failed: bool) -> None:
        add_run_statistics(tables.root, spark.createDataFrame([(tables.run_id, alerts, failed)], "run_id string, alerts_processed bigint, failed boolean")
                           .withColumn("run_time", as_timestamp(as_of)))

    try:
        result, alerts = work(tables)
    except Exception:
        record(0, True)
        raise
    record(int(alerts), False)
    return result


def add_run_statistics(root: str, runs: DataFrame) -> None:
    """Put runs (run_id, run_time, alerts_processed, failed) into the run statistics, each in place of its like."""
    runs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "failed").parquet(f"{root}/run_stats")


def store_records(tables: RunTables, records: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Parse records once and write them; returns the alerts and the rejected records.

    Both lie in one table, partitioned by ``rejected``, so each reader scans only its part.
    """
    parsed = normalize.parse_records(records, as_of).withColumn("rejected", F.col("reject_reason").isNotNull())
    stored = tables.write("records", parsed, partition="rejected")
    rejected = F.col("rejected").cast("boolean")
    return normalize.canonical_from_parsed(stored.filter(~rejected)), normalize.rejects_from_parsed(stored.filter(rejected))


def store_enriched(tables: RunTables, alerts: DataFrame, feed: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Enrich alerts from the feed and write them."""
    # Both enrichment joins read the lookup (one row per distinct address): compute it once.
    lookup = intel.address_intel(intel.distinct_alert_addresses(alerts), intel.intel_networks(feed)).persist(StorageLevel.MEMORY_AND_DISK)
    enriched = tables.write("enriched", enrich.enrich_with_lookup(alerts, lookup, extra_columns=extra_columns or []))
    lookup.unpersist()
    return enriched


def respond_to(tables: RunTables, triaged: DataFrame, prior_blocks: DataFrame, as_of, playbook: dict | None = None,
               recipients=DEFAULT_RECIPIENTS, quarantine_levels=()) -> tuple[DataFrame, DataFrame]:
    """Write all that follows from triaged alerts; returns the processed alerts and the new blocks.

    The blocklist, the cases and their observables last from run to run: a run
    adds an address or a case only if no earlier run has it. Processed alerts
    carry the id of their case, which follows from their content.
    """
    before = blocks_before(tables, prior_blocks)
    book = respond.playbook_with_quarantine(quarantine_levels, playbook) if quarantine_levels else playbook
    owners = respond.block_owners(triaged, before, book).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = respond.alert_outcomes(triaged, before, as_of, book, keep_columns=True, owners=owners)
    processed = tables.write("processed", cases.with_case_ids(outcomes))

    new_blocks = tables.write("blocklist", respond.block_decisions(triaged, before, as_of, playbook=book, owners=owners))
    owners.unpersist()
    tables.write("merged_blocklist", respond.merge_blocklist(before, new_blocks))
    opened = tables.add_new("cases", cases.alert_cases(processed, addresses=True), "case_id")
    tables.write("observables", cases.case_observables(opened, keep=["opened_at"]))
    responses = {
        "audit": respond.action_audit(processed, as_of),
        "alert_log": respond.alert_log_lines(triaged, as_of, book),
        "monitoring": respond.monitoring_queue(triaged, as_of, book),
        "outbox": respond.notification_outbox(triaged, as_of, list(recipients), book),
        "tickets": respond.incident_tickets(triaged, as_of, book),
        "quarantine": respond.quarantine_list(triaged, as_of, book),
    }
    for name, table in responses.items():
        tables.write(name, table)
    return processed, new_blocks


def _batch(tables, folder, as_of, playbook, recipients, quarantine_levels, model_path) -> DataFrame:
    spark = tables.spark
    records = spread(read_table(spark, folder, "alert_records"))
    scorer = alert_scorer(model_path)
    normalized, rejects = store_records(tables, records, as_of)
    enriched = store_enriched(tables, normalized, read_table(spark, folder, "net_intel"))
    triaged = tables.write("triaged", scorer(enriched, as_of, rank=True))
    processed, new_blocks = respond_to(tables, triaged, read_table(spark, folder, "prior_blocks"), as_of, playbook, recipients,
                                       quarantine_levels)
    export_csv(processed, f"{tables.root}/exports/run={run_time_text(as_of)}")
    return tables.write("summary", _summary(records, rejects, processed, new_blocks))


def _summary(records: DataFrame, rejects: DataFrame, processed: DataFrame, new_blocks: DataFrame) -> DataFrame:
    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    counts = processed.agg(
        F.count(F.lit(1)).cast("long").alias("processed"),
        count_if(F.col("risk_level") == "Low").alias("low_count"),
        count_if(F.col("risk_level") == "Medium").alias("medium_count"),
        count_if(F.col("risk_level") == "High").alias("high_count"),
        count_if(F.col("action_status") == "Completed").alias("completed"),
        count_if(F.col("action_status") == "Failed").alias("failed"),
        count_if(F.array_contains(F.col("actions_taken"), "create_ticket")).alias("tickets"),
        count_if(F.array_contains(F.col("actions_taken"), "email_alert")).alias("emails"),
        count_if(F.array_contains(F.col("actions_taken"), "block_ip")).alias("blocks"),
    ).first()
    alerts_in = records.count()
    rejected = rejects.count()
    new_rows = new_blocks.count()
    spark = processed.sparkSession
    return spark.createDataFrame(
        [(alerts_in, rejected, counts["processed"], counts["low_count"], counts["medium_count"],
          counts["high_count"], counts["completed"], counts["failed"], counts["tickets"], counts["emails"],
          counts["blocks"], new_rows)],
        "alerts_in bigint, rejected bigint, processed bigint, low_count bigint, medium_count bigint, "
        "high_count bigint, completed bigint, failed bigint, tickets bigint, emails bigint, blocks bigint, "
        "new_block_rows bigint",
    )


def run_report(spark: SparkSession, stats_path: str) -> DataFrame:
    """successful_runs, alerts_processed, last_run_time, errors from a run-stats table.

    A run id that was recorded more than once (a replayed micro-batch)
    counts once.
    """
    stats = spark.read.parquet(stats_path).withColumn("failed", F.col("failed").cast("boolean")).dropDuplicates(["run_id", "failed"])
    return stats.agg(
        F.coalesce(F.sum(F.when(~F.col("failed"), 1).otherwise(0)), F.lit(0)).cast("long").alias("successful_runs"),
        F.coalesce(F.sum(F.when(~F.col("failed"), F.col("alerts_processed")).otherwise(0)), F.lit(0)).cast("long")
        .alias("alerts_processed"),
        F.max(F.when(~F.col("failed"), F.col("run_time"))).alias("last_run_time"),
        F.coalesce(F.sum(F.when(F.col("failed"), 1).otherwise(0)), F.lit(0)).cast("long").alias("errors"),
    )


# ---------------------------------------------------------------- registered jobs


def alert_batch_run(spark, folder, as_of=RUN_AS_OF):
    """Run the batch job into a fresh folder and return its summary row."""
    return run_alert_batch(spark, folder, run_folder(spark, "batch"), as_of)


def model_response_run(spark, folder, model_path: str, as_of=RUN_AS_OF):
    """Run the batch job with a saved risk model as scorer; returns how each alert was answered."""
    out_root = run_folder(spark, "model-batch")
    run_alert_batch(spark, folder, out_root, as_of, model_path=model_path)
    return spark.read.parquet(f"{out_root}/processed").select(
        "id", "source_ip", "risk_level", "risk_score", "confidence", "priority", "actions_taken", "action_status")


def result_export_csv(spark, folder, as_of=RUN_AS_OF):
    """Export processed alerts as CSV into a run-time folder and read it back."""
    use_utc(spark)
    stages = AlertStages(spark, folder, as_of)
    target = f"{run_folder(spark, 'export')}/run={run_time_text(as_of)}"
    export_csv(stages.processed, target)
    return read_export_csv(spark, target)


def run_statistics(spark, folder, as_of=RUN_AS_OF):
    """Run the batch job once and report the run-statistics table."""
    out_root = run_folder(spark, "batch")
    run_alert_batch(spark, folder, out_root, as_of)
    return run_report(spark, f"{out_root}/run_stats")

