"""Daily runs against the batch job over all days, and run again."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from alertflow.plans import daily, runs

TABLES = ("records", "enriched", "triaged", "processed", "blocklist", "merged_blocklist", "cases", "observables", "audit", "alert_log",
          "monitoring", "outbox", "tickets", "quarantine", "day_summary", "run_stats")


def test_days_add_up_to_one_run_and_repeats_change_nothing(spark, small_folder, scratch_dir):
    out = f"{scratch_dir}/days"
    read = lambda name: spark.read.option("basePath", f"{out}/{name}").schema(schemas[name]).parquet(f"{out}/{name}")
    days = daily.run_days(spark, small_folder, out).orderBy("run_date").collect()
    whole = runs.run_alert_batch(spark, small_folder, f"{scratch_dir}/whole").first()
    for name, total in (("alerts_in",) * 2, ("rejected",) * 2, ("processed",) * 2, ("high_count",) * 2, ("new_blocks", "new_block_rows")):
        assert sum(d[name] for d in days) == whole[total], name
    prior = {r.ip for r in spark.read.parquet(f"{small_folder}/prior_blocks.parquet").collect()}
    received = {r[0] for r in spark.read.parquet(f"{small_folder}/alert_records.parquet").select(F.to_date("received_at")).collect()}
    assert {d.run_date for d in days} == received

    # A walk over the days in order gives the same blocks and known alerts.
    listed = set(prior)
    processed = spark.read.parquet(f"{out}/processed")
    blocklist = spark.read.parquet(f"{out}/blocklist")
    assert blocklist.count() == blocklist.select("ip").distinct().count()
    for day in days:
        stamp = F.lit(day.run_date + datetime.timedelta(days=1)).cast("timestamp")
        high = [r for r in processed.filter(F.col("triage_timestamp") == stamp).filter("risk_level = 'High'").collect() if r.block_outcome != "skipped"]
        new = {r.source_ip for r in high} - listed
        assert day.known_alerts == sum(r.source_ip in listed for r in high)
        assert {r.ip for r in blocklist.filter(F.col("blocked_timestamp") == stamp).collect()} == new and day.new_blocks == len(new)
        assert sum(r.block_outcome == "blocked" for r in high) >= len(new)
        listed |= new
        assert day.blocklist_size == len(listed)
        ranks = [r.queue_rank for r in processed.filter(F.col("triage_timestamp") == stamp).collect()]
        assert min(ranks) == 1 and max(ranks) <= len(ranks)

    schemas = {name: spark.read.parquet(f"{out}/{name}").schema for name in TABLES if name != "quarantine"}
    content = lambda: {name: sorted(map(str, read(name).collect())) for name in schemas}
    before = content()
    middle = days[len(days) // 2].run_date
    again = daily.run_days(spark, small_folder, out, middle, middle).collect()
    assert again == [d for d in days if d.run_date == middle]
    after = content()
    merged = "merged_blocklist"
    assert {k: v for k, v in after.items() if k != merged} == {k: v for k, v in before.items() if k != merged}
    assert runs.run_report(spark, f"{out}/run_stats").first()["successful_runs"] == len(days)


def test_no_records_give_no_days(spark, small_folder, scratch_dir):
    assert daily.run_days(spark, small_folder, f"{scratch_dir}/none", first=datetime.date(2100, 1, 1)).count() == 0
