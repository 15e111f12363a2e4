"""The stages together on a small folder of tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from alertflow.llm import toxicity


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_every_stage_decides_and_keeps_the_columns(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small_folder)
        assert after.columns == docs.columns
        kept = spark.createDataFrame(after.collect(), docs.schema)
        assert 0 < kept.count() <= docs.count()
    assert kept.count() < docs.count()
    packed = corpus_pipeline.pack_sequences(spark, kept, small_folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept.collect()}


def test_toxic_words_are_learned(spark):
    # Made-up texts; "vile" stands for a toxic word.
    rows = [(i, f"some plain words {i % 7} here" + " vile" * (i % 5 == 0) + " and more", "en", f"mine{i}") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "xx", None)], "doc_id long, text string, lang string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(600))
    assert 0 <= scores[900] == scores[901] < 0.5
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 482
    assert all(r.toxicity == f"mine{r.doc_id}" for r in kept.filter("doc_id < 600").collect())


def test_all_labels_outside_the_training_set_the_thresholds(spark):
    # Made-up texts; "vile" stands for a toxic word. One text in 40 is in the rare language.
    rows = [(i, f"plain words {i % 7}" + " vile" * (i % 3 == 0), "rare" if i % 40 == 0 else "en") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(2400)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels, per_class=30).thresholds.keys() == {"en", "rare"}


def test_thresholds_equal_a_search_over_all_scores(spark):
    rng = random.Random(3)
    rows = []
    for lang, shift in (("a", 0.0), ("b", 0.3)):
        for _ in range(400):
            toxic = int(rng.random() < 0.2)
            rows.append((lang, min(1.0, max(0.0, rng.gauss(0.3 + 0.3 * toxic + shift, 0.12))), toxic, False))
    rows += [("a", 0.9, 0, True), ("one class", 0.7, 1, False), (None, 0.2, 1, False)]
    got = toxicity._best_thresholds(spark.createDataFrame(rows, "lang string, toxicity double, toxic int, trained boolean"))
    assert got.keys() == {"a", "b"}
    for lang, threshold in got.items():
        known = [(s, t) for name, s, t, trained in rows if name == lang and not trained]

        def f1(at):
            hits = sum(t for s, t in known if s >= at)
            return 2 * hits / (sum(s >= at for s, _ in known) + sum(t for _, t in known))

        assert f1(threshold) >= max(f1(s) for s, _ in known) - 0.01


def test_labels_of_one_class_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.score_texts(docs, toxicity.train(docs, labels)).first().toxicity < 0.5
    assert toxicity.without_toxic(docs.limit(0), labels.limit(0)).count() == 0
