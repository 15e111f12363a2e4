"""Take in folders of alert export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertflow.plans.alerts import RUN_AS_OF, use_utc
from alertflow.plans.runs import run_time_text, store_records
from alertflow.sources.exports import read_csv_alert_files, read_json_alert_files
from alertflow.sources.run_tables import RunTables

READERS = {"json": read_json_alert_files, "csv": read_csv_alert_files}


def ingest_files(spark: SparkSession, folder: str, out_root: str, file_format: str, as_of=RUN_AS_OF) -> DataFrame:
    """Read a folder of 'json' or 'csv' exports; returns their alerts.

    Writes records/ (alerts and, apart from them, rejected records with the
    reason) and failed_files/ (files that could not be read in whole, with the
    reason and how many records were still readable). Neither a bad record nor a
    bad file stops the job; repeating it replaces its own rows.
    """
    use_utc(spark)
    tables = RunTables(spark, out_root, f"run-{run_time_text(as_of)}")
    records, failures = READERS[file_format](spark, folder)
    tables.write("failed_files", failures)
    alerts, _ = store_records(tables, records, as_of)
    return alerts
