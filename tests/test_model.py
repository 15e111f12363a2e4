"""Risk model: split sizes, held-out accuracy, reload, encodings and fallback."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from alertflow.plans import model
from alertflow.plans.alerts import RUN_AS_OF, AlertStages


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_sizes_per_label(spark, folder):
    split = model.stratified_split(spark, folder)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in {k[0] for k in counts}:
        m = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert counts.get((label, "test"), 0) == math.floor(0.2 * m)
    again = model.stratified_split(spark, folder)
    assert sorted(split.collect()) == sorted(again.collect())


def test_split_is_the_same_with_fewer_columns(spark):
    # Alerts made up for the test.
    rows = spark.range(60).selectExpr("cast(id as string) AS id", "if(id % 3 = 0, 'High', 'Low') AS risk_level", "repeat('x', 9) AS description")
    narrow = model.split_rows(rows, keep=["id"])
    assert set(narrow.columns) == {"id", "label", "split"}
    assert sorted(narrow.select("id", "label", "split").collect()) == sorted(model.split_rows(rows).select("id", "label", "split").collect())


def test_training_accuracy_and_reload(spark, folder):
    report = model.risk_model_train(spark, folder).first()
    assert report["num_trees"] == 100 and report["max_depth"] == 10
    assert report["test_accuracy"] >= 0.85
    persisted = model.risk_model_persist(spark, folder)
    assert persisted.filter(
        (F.col("level_before") != F.col("level_after")) | (F.col("score_before") != F.col("score_after"))
    ).count() == 0
    scores = model.risk_model_predict(spark, folder).agg(F.min("model_score"), F.max("model_score")).first()
    assert 33.33 <= scores[0] and scores[1] <= 100.0
    evaluation = {r["label"]: r for r in model.risk_model_evaluate(spark, folder).collect()}
    assert evaluation["accuracy"]["precision"] == pytest.approx(report["test_accuracy"])


def test_later_weeks_change_no_earlier_comparison(spark, small_folder, scratch_dir):
    from alertflow.operators import enrich, normalize, triage
    from alertflow.plans import alerts

    stages = alerts.AlertStages(spark, small_folder)
    received = normalize.canonical_from_parsed(stages.parsed, keep=["received_at"])
    rows = triage.triage_rules(enrich.enrich_with_lookup(received, stages.enrich_lookup, extra_columns=["received_at"]), alerts.RUN_AS_OF, rank=False)
    whole = model.retraining_gain(spark, rows, f"{scratch_dir}/whole").orderBy("week_start").collect()
    early = model.retraining_gain(spark, rows.filter("received_at < '2025-06-22'"), f"{scratch_dir}/early").orderBy("week_start").collect()
    assert len(early) == 2 and early == whole[:2] and len(whole) == 4
    assert whole[0].first_accuracy == whole[0].retrained_accuracy
    assert sum(r.test_rows for r in whole) + whole[0].train_rows == rows.count()
