"""The batch job for every day of received alerts, many days in one pass.

Each day is a run of its own, made at the following midnight, with its own
partition in every table of ``plans.runs``. Only the blocklist and the cases
pass from day to day, and both follow from who comes first: an address is
blocked by the earliest run with an alert that can block it. So a backlog of
days is read, enriched and scored once, instead of once for each day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow import schemas
from alertflow.functions import net
from alertflow.operators import normalize, respond, triage
from alertflow.operators.ordering import rank_by
from alertflow.plans.alerts import DEFAULT_RECIPIENTS, use_utc
from alertflow.plans.runs import add_run_statistics, blocks_before, export_csv, respond_to, store_enriched
from alertflow.session import run_folder
from alertflow.sources.run_tables import DatedRunTables, run_name
from alertflow.sources.tables import read_table, spread

# The column of each table that holds the time of the run.
RUN_TIMES = {
    "records": "run_time", "enriched": "run_time", "triaged": "triage_timestamp", "processed": "triage_timestamp",
    "blocklist": "blocked_timestamp", "cases": "opened_at", "observables": "opened_at", "audit": "timestamp", "alert_log": "logged_at",
    "monitoring": "monitoring_start", "outbox": "queued_at", "tickets": "created_timestamp", "quarantine": "quarantine_timestamp",
    "day_summary": "run_time",
}


def run_days(spark: SparkSession, folder: str, out_root: str, first: datetime.date | None = None, last: datetime.date | None = None,
             playbook: dict | None = None, recipients=DEFAULT_RECIPIENTS) -> DataFrame:
    """Run the batch job for each UTC day on which alerts were received; returns one row of figures per day.

    ``first`` and ``last`` limit the days. Runs of earlier days in the same
    output folder keep their blocks and cases; days that are run again replace
    their own rows only, so to change an old day's input, run all days from it on.
    """
    use_utc(spark)
    received = read_table(spark, folder, "alert_records")
    if first is not None:
        received = received.filter(F.col("received_at") >= F.lit(first).cast("timestamp"))
    if last is not None:
        received = received.filter(F.col("received_at") < F.lit(last + datetime.timedelta(days=1)).cast("timestamp"))
    run_times = [r[0] for r in received.select(_next_midnight().alias("run_time")).distinct().orderBy("run_time").collect()]
    if not run_times:
        return spark.createDataFrame([], DAY_SCHEMA)
    tables = DatedRunTables(spark, out_root, run_times, RUN_TIMES)

    def record(counts: DataFrame, failed: bool) -> None:
        add_run_statistics(tables.root, counts.withColumn("run_id", run_name(F.col("run_time"))).withColumn("failed", F.lit(failed)))

    try:
        days = _work(tables, spread(received), read_table(spark, folder, "net_intel"), read_table(spark, folder, "prior_blocks"),
                     playbook, recipients)
    except Exception:
        record(spark.createDataFrame([(t, 0) for t in run_times], "run_time timestamp, alerts_processed bigint"), True)
        raise
    record(days.select("run_time", F.col("processed").alias("alerts_processed")), False)
    return days.drop("run_time")


DAY_SCHEMA = ("run_date date, alerts_in bigint, rejected bigint, processed bigint, high_count bigint, new_blocks bigint, "
              "known_alerts bigint, blocklist_size bigint")


def _next_midnight() -> Column:
    return F.date_add(F.to_date("received_at"), 1).cast("timestamp")


def _work(tables: DatedRunTables, received: DataFrame, feed: DataFrame, prior_blocks: DataFrame, playbook, recipients) -> DataFrame:
    parsed = normalize.parse_records(received, _next_midnight()).withColumn("rejected", F.col("reject_reason").isNotNull())
    records = tables.write("records", parsed.withColumn("run_time", _next_midnight()), partition="rejected")
    alerts = records.filter(~F.col("rejected").cast("boolean")).select(*schemas.CANONICAL_COLUMNS, "run_time")
    enriched = store_enriched(tables, alerts, feed, ["run_time"])
    triaged = tables.write("triaged", _ranked_by_day(triage.triage_rules(enriched, F.col("run_time"), rank=False).drop("run_time")))
    processed, new_blocks = respond_to(tables, triaged, prior_blocks, F.col("triage_timestamp"), playbook, recipients)
    export_csv(processed, f"{tables.root}/exports", F.date_format("triage_timestamp", "yyyy-MM-dd'T'HH-mm-ss"))
    return tables.write("day_summary", _day_figures(records, processed, new_blocks, blocks_before(tables, prior_blocks)))


def _ranked_by_day(scored: DataFrame) -> DataFrame:
    """Each run's analyst queue: one rank over all runs, less the alerts of earlier runs."""
    ranked = rank_by(scored, [F.col("triage_timestamp").asc(), *triage.queue_order()], "queue_rank",
                     key_columns=["triage_timestamp", *triage.QUEUE_KEYS])
    before = ranked.groupBy("triage_timestamp").agg((F.min("queue_rank") - 1).alias("_before"))
    return ranked.join(before, "triage_timestamp").withColumn("queue_rank", F.col("queue_rank") - F.col("_before")).select(*ranked.columns)


def _day_figures(records: DataFrame, processed: DataFrame, new_blocks: DataFrame, before: DataFrame) -> DataFrame:
    """What came into each run and what became of it.

    An alert is known if an earlier run, or the blocklist given at first, had
    blocked its source.
    """
    listed = respond.prior_block_ips(before).withColumn("_since", F.lit(None).cast("timestamp")).unionByName(
        new_blocks.select(F.col("ip").alias("source_ip"), F.col("blocked_timestamp").alias("_since"))).withColumn("_listed", F.lit(True))
    high = F.col("risk_level") == "High"
    known = high & ~net.block_exempt(F.col("source_ip")) & F.col("_listed") & (
        F.col("_since").isNull() | (F.col("_since") < F.col("triage_timestamp")))
    parts = [
        records.groupBy("run_time").agg(F.count(F.lit(1)).alias("alerts_in"), F.count_if(F.col("rejected").cast("boolean")).alias("rejected")),
        processed.join(listed, "source_ip", "left").groupBy(F.col("triage_timestamp").alias("run_time")).agg(
            F.count(F.lit(1)).alias("processed"), F.count_if(high).alias("high_count"), F.count_if(known).alias("known_alerts")),
        new_blocks.groupBy(F.col("blocked_timestamp").alias("run_time")).agg(F.count(F.lit(1)).alias("new_blocks")),
    ]
    counts = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    names = ["alerts_in", "rejected", "processed", "high_count", "new_blocks", "known_alerts"]
    days = counts.groupBy("run_time").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    # One row per day is left, so putting them in order needs no more than one task.
    so_far = F.sum("new_blocks").over(Window.orderBy("run_time"))
    return days.withColumn("blocklist_size", so_far + F.lit(respond.prior_block_ips(before).count())).select(
        F.date_sub(F.to_date("run_time"), 1).alias("run_date"), *names, "blocklist_size", "run_time")


def daily_alert_runs(spark, folder):
    """What each day's run of the alert job received, found and blocked, given the blocks of all days before."""
    return run_days(spark, folder, run_folder(spark, "daily"))
