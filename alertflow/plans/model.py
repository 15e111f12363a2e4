"""Risk-model jobs: encoding, features, split, training, evaluation,
prediction, persistence and model triage.

A model is trained from one folder's alerts and saved under the session's
checkpoint root; jobs that score with it load it from that explicit path.
Training happens once per session for a given folder and run time, and is
timed apart from scoring.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.operators import model as risk_model
from alertflow.operators import enrich, normalize, triage
from alertflow.operators.normalize import as_timestamp
from alertflow.operators.ordering import rank_by
from alertflow.plans.alerts import RUN_AS_OF, AlertStages
from alertflow.session import run_folder
from alertflow.sources.tables import table_state

SPLIT_SEED = 42
TEST_SHARE = 0.2

MODEL_COLUMNS = [*risk_model.CATEGORICAL_FEATURES, *risk_model.NUMERIC_FEATURES, *risk_model.BOOLEAN_FEATURES, "risk_level"]

_trained: dict[tuple, dict] = {}


def split_rows(triaged: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
               keep: Sequence[str] | None = None) -> DataFrame:
    """Stratified train/test split: within each risk level, exactly
    floor(test_share x m) of its m rows go to test.

    Rows are ordered by (label, seeded hash of the alert's content) with a
    distributed position (no single task sees a whole label), and the first
    floor(share x m) positions of each label are the test rows. The outcome
    depends only on the seed and the rows, not on partitioning or order.
    With ``keep``, only these columns are carried along; the split is the same.
    """
    # A seeded 64-bit hash of the whole row: equal rows hash equally, and a
    # collision only changes the order among rows, never a label's test count.
    hashed = triaged.withColumn("label", F.col("risk_level")).withColumn(
        "_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in triaged.columns])
    ).select(*(triaged.columns if keep is None else keep), "label", "_h")
    positioned = rank_by(hashed, [F.col("label").asc(), F.col("_h").asc()], "_position", ["label", "_h"], ties=False)
    counts = positioned.groupBy("label").agg(F.count(F.lit(1)).alias("_m"))
    starts = counts.select(
        "label", "_m",
        (F.sum("_m").over(_label_window()) - F.col("_m")).alias("_start"),
    )
    joined = positioned.join(F.broadcast(starts), "label")
    in_label = F.col("_position") - F.col("_start")
    test = in_label <= F.floor(F.col("_m") * F.lit(test_share))
    return joined.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h", "_position", "_m", "_start"
    )


def _label_window():
    from pyspark.sql import Window

    # One row per label (three rows): an unpartitioned window is bounded work.
    return Window.orderBy("label").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trained_model(spark: SparkSession, folder: str, as_of=RUN_AS_OF) -> dict:
    """Train (once per session) and save the model; returns its path and
    the split and timing figures."""
    key = (folder, str(as_of), spark.sparkContext.applicationId, table_state(spark, folder))
    if key in _trained:
        return _trained[key]
    path = run_folder(spark, "risk-model")
    # The encoder, the forest and the test all read the split rows: written once, with the model's columns only.
    split_rows(AlertStages(spark, folder, as_of).scored, keep=["id", *MODEL_COLUMNS]).write.parquet(f"{path}-split")
    split = spark.read.parquet(f"{path}-split")
    encoder = risk_model.fit_encoder(split)
    started = time.time()
    model = risk_model.train(split.filter(F.col("split") == "train"), encoder)
    risk_model.save(model, path)
    info = {"model": model, "path": path, "train_seconds": time.time() - started, "split": split, "encoder": encoder}
    _trained[key] = info
    return info


def category_encoding(spark, folder, as_of=RUN_AS_OF):
    """Frozen integer codes of the four categorical model inputs."""
    encoder = risk_model.fit_encoder(AlertStages(spark, folder, as_of).enriched)
    return risk_model.encoding_table(spark, encoder)


def feature_assembly(spark, folder, as_of=RUN_AS_OF):
    """Each alert's 11-number feature vector."""
    stages = AlertStages(spark, folder, as_of)
    encoder = risk_model.fit_encoder(stages.enriched)
    return risk_model.assemble_features(stages.enriched, encoder)


def stratified_split(spark, folder, as_of=RUN_AS_OF):
    return split_rows(AlertStages(spark, folder, as_of).scored).select("id", "label", "split")


def _test_predictions(spark, folder, as_of) -> DataFrame:
    """The model's predictions for the test rows, written once next to the model."""
    info = trained_model(spark, folder, as_of)
    path = f"{info['path']}-test-predictions"
    if "predictions" not in info:
        test_rows = info["split"].filter(F.col("split") == "test")
        predicted = risk_model.predict(info["model"], test_rows)
        predicted.select(*[c for c in predicted.columns if c in ("id", "alert_key", "label", "predicted_level", "model_score")]).write.parquet(path)
        info["predictions"] = path
    return spark.read.parquet(path)


def risk_model_train(spark, folder, as_of=RUN_AS_OF):
    """Train the forest on the training split; report held-out accuracy."""
    info = trained_model(spark, folder, as_of)
    split = info["split"]
    predictions = _test_predictions(spark, folder, as_of)
    accuracy = predictions.agg(
        F.avg(F.when(F.col("predicted_level") == F.col("label"), 1.0).otherwise(0.0)).alias("test_accuracy")
    )
    sizes = split.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("test_rows"),
    )
    size_row = sizes.first()
    accuracy_row = accuracy.first()
    return spark.createDataFrame(
        [(size_row["train_rows"], size_row["test_rows"], risk_model.NUM_TREES, risk_model.MAX_DEPTH,
          float(accuracy_row["test_accuracy"] or 0.0))],
        "train_rows bigint, test_rows bigint, num_trees int, max_depth int, test_accuracy double",
    )


def evaluation_report(predictions: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support; macro and weighted means; accuracy.

    Only the confusion counts (at most classes x classes rows) are gathered;
    the ratios are computed from them.
    """
    spark = predictions.sparkSession
    counts = {
        (row["label"], row["predicted_level"]): row["n"]
        for row in predictions.groupBy("label", "predicted_level").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(counts.values())
    rows = []
    for level in risk_model.LABELS:
        tp = counts.get((level, level), 0)
        predicted = sum(n for (_, p), n in counts.items() if p == level)
        support = sum(n for (t, _), n in counts.items() if t == level)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((level, precision, recall, f1, support))
    k = len(rows)
    macro = tuple(sum(r[i] for r in rows) / k for i in (1, 2, 3))
    weighted = tuple(sum(r[i] * r[4] for r in rows) / total if total else 0.0 for i in (1, 2, 3))
    accuracy = sum(counts.get((lv, lv), 0) for lv in risk_model.LABELS) / total if total else 0.0
    rows.append(("macro avg", *macro, total))
    rows.append(("weighted avg", *weighted, total))
    rows.append(("accuracy", accuracy, accuracy, accuracy, total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")


def risk_model_evaluate(spark, folder, as_of=RUN_AS_OF):
    return evaluation_report(_test_predictions(spark, folder, as_of))


def risk_model_predict(spark, folder, as_of=RUN_AS_OF):
    """Predicted level and certainty score for every enriched alert."""
    info = trained_model(spark, folder, as_of)
    model = risk_model.load(info["path"])
    return risk_model.predict(model, AlertStages(spark, folder, as_of).enriched).select(
        "id", "predicted_level", "model_score"
    )


def risk_model_persist(spark, folder, as_of=RUN_AS_OF):
    """Predictions of the fitted model and of the one loaded from where it was saved."""
    info = trained_model(spark, folder, as_of)
    before = risk_model.predict(info["model"], AlertStages(spark, folder, as_of).enriched).withColumnsRenamed(
        {"predicted_level": "level_before", "model_score": "score_before"})
    after = risk_model.predict(risk_model.load(info["path"]), before).withColumnsRenamed(
        {"predicted_level": "level_after", "model_score": "score_after"})
    return after.select("id", "level_before", "level_after", "score_before", "score_after")


def triage_with_model(enriched: DataFrame, model_path: str, as_of, rank: bool = True) -> DataFrame:
    """Model triage: level and score from the model saved at a path, then
    confidence, priority and, when rank is set, queue rank. Without the
    categorical inputs every row gets Medium and 50.0; any other failure is an error."""
    if risk_model.has_categorical_inputs(enriched):
        scored = risk_model.predict(risk_model.load(model_path), enriched).withColumnsRenamed(
            {"predicted_level": "risk_level", "model_score": "risk_score"})
    else:
        scored = enriched.withColumn("risk_level", F.lit("Medium")).withColumn("risk_score", F.lit(50.0))
    with_tiers = (
        scored.withColumn("triage_timestamp", as_timestamp(as_of))
        .withColumn("confidence", triage.confidence(F.col("risk_score")))
        .withColumn("priority", triage.priority(F.col("risk_level"), F.col("source_abuse_score"), F.col("event_type")))
    )
    return rank_by(with_tiers, triage.queue_order(), "queue_rank", key_columns=triage.QUEUE_KEYS) if rank else with_tiers


def alert_scorer(model_path: str | None = None):
    """The function of (enriched, as_of, rank) that triages alerts: by rules, or with the saved model at a path.

    Jobs call this before they write anything, so a missing model stops them at once.
    """
    if model_path is None:
        return triage.triage_rules
    risk_model.load(model_path)
    return lambda enriched, as_of, rank=True: triage_with_model(enriched, model_path, as_of, rank)


def model_triage(spark, folder, model_path: str, as_of=RUN_AS_OF):
    """The analyst queue by the saved model at a path."""
    triaged = triage_with_model(AlertStages(spark, folder, as_of).enriched, model_path, as_of)
    return triaged.select("id", "risk_level", "risk_score", "triage_timestamp", "confidence", "priority", "queue_rank")


def retraining_gain(spark: SparkSession, rows: DataFrame, out_root: str) -> DataFrame:
    """Week by week, how well the first week's model and one trained on all earlier weeks predict the rules' levels.

    ``rows`` are triaged alerts with received_at; weeks count from the earliest
    one's day. They are written once, and each model trains on rows whose places
    their content gives, so later weeks change no earlier result.
    """
    path = f"{out_root}/days"
    rows.select(*MODEL_COLUMNS, F.to_date("received_at").alias("day")).write.parquet(path)
    days = spark.read.parquet(path)
    start = days.agg(F.min("day")).first()[0]
    if start is None:
        return spark.createDataFrame([], GAIN_SCHEMA)
    weeks = days.select(*MODEL_COLUMNS, F.floor(F.date_diff("day", F.lit(start)) / 7).cast("int").alias("week"))
    sizes = {row["week"]: row["count"] for row in weeks.groupBy("week").count().collect()}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def trained_before(week: int):
        known = weeks.filter(F.col("week") < week)
        return risk_model.train(known.repartition(parts, *MODEL_COLUMNS), risk_model.fit_encoder(known))

    def hits(model, week: int) -> int:
        return risk_model.predict(model, weeks.filter(F.col("week") == week)).filter("predicted_level = risk_level").count()

    first, gains = trained_before(1), []
    for week in sorted(set(sizes) - {0}):
        earlier = [w for w in sizes if w < week]
        retrained = first if earlier == [0] else trained_before(week)
        accuracy = [hits(model, week) / sizes[week] for model in dict.fromkeys([first, retrained])]
        gains.append((start + datetime.timedelta(weeks=week), sum(sizes[w] for w in earlier), sizes[week], accuracy[0], accuracy[-1]))
    return spark.createDataFrame(gains, GAIN_SCHEMA)


GAIN_SCHEMA = "week_start date, train_rows bigint, test_rows bigint, first_accuracy double, retrained_accuracy double"


def model_retraining_gain(spark, folder, as_of=RUN_AS_OF):
    """Whether retraining the risk model on newer alerts beats keeping the first one."""
    stages = AlertStages(spark, folder, as_of)
    alerts = normalize.canonical_from_parsed(stages.parsed, keep=["received_at"])
    enriched = enrich.enrich_with_lookup(alerts, stages.enrich_lookup, extra_columns=["received_at"])
    out_root = run_folder(spark, "retraining")
    return retraining_gain(spark, triage.triage_rules(enriched, as_of, rank=False), out_root)
