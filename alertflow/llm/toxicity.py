"""A small convolutional text classifier for toxic documents.

Lower-cased words are hashed to embeddings; filters one, two and three words wide
slide over the whole text, each keeps its strongest response, and a logistic
layer turns these into a score. Fitting runs in numpy on a bounded sample of
labelled texts (at most ``SAMPLE_PER_CLASS`` toxic and twice as many others, chosen by a hash of the id);
scoring runs in the tasks on every whole text. Words that the sample lacks have a
zero embedding, so they do not sway a score.

A score of 0.5 separates the classes overall. Scores are not equally sharp in
every language, so each language has its own threshold. All labelled texts that the
network was not trained on decide it: they are scored in the tasks and counted by
language, score and label.

Results for unusual input: null and empty texts get the score of a text without
known words; labels that are null are ignored; a language without labelled rows
or without texts of both classes outside the training uses 0.5; without labels of both classes every score is the share of toxic
labels; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow.llm.text import slices, split_words

BUCKETS = 1 << 18
SAMPLE_PER_CLASS = 2500
SCORE_BINS = 1 << 12
_WIDTHS = (1, 2, 3)
_SIZE, _FILTERS = 6, 4
_GAP = max(_WIDTHS) - 1  # empty words after each text, so that no window holds two texts


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, with a gap after each text, and where each text begins. Bucket 0 is for the gap."""
    words = split_words(batch.column("text"), lower=True)
    buckets = (words.hashes() % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    first = words.first + _GAP * np.arange(len(words.first))
    return np.insert(buckets, np.repeat(words.first[1:], _GAP), 0), first


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)  # per width: words x embedding x filters
    shift: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 11) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        filters = [rng.normal(0, 0.3, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        for width in filters:
            width[:, 0] = np.abs(width[:, 0]) + 0.2
        channels = _FILTERS * len(_WIDTHS)
        return cls(np.zeros((BUCKETS, _SIZE), np.float32), filters, np.zeros(channels, np.float32), np.full(channels, 0.1, np.float32))

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """Filter responses at each word, before the maximum over a text."""
        vectors = self.embedding[buckets]
        out = np.empty((len(buckets), len(self.shift)), np.float32)
        for i, width in enumerate(self.filters):
            part = vectors @ width[0]
            for j in range(1, len(width)):
                part[:-j] += vectors[j:] @ width[j]
            out[:, i * _FILTERS:(i + 1) * _FILTERS] = part
        return out

    def score(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) == 1:
            return np.zeros(0)
        strongest = np.maximum(np.maximum.reduceat(self.responses(buckets), first[:-1]) + self.shift, 0)
        return 1 / (1 + np.exp(-(strongest @ self.weights + self.bias).astype(np.float64)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.05, batch: int = 32) -> None:
        """Gradient descent with steps scaled by past gradients."""
        known, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for text, label in zip(texts, labels):
            words = np.unique(text)
            known[words] += 1
            toxic[words] += label
        share, seen = labels.mean(), known > 0
        rng = np.random.default_rng(7)
        # Start from how much more often than expected a word is in toxic texts.
        lift = (toxic - known * share) / np.sqrt(known * share * (1 - share) + 1)
        self.embedding[seen] = rng.normal(0, 0.05, (int(seen.sum()), _SIZE))
        self.embedding[:, 0] += np.clip(lift / 4, -1, 3)
        self.embedding[0] = 0
        past = {name: 1e-2 for name in ("filters0", "filters1", "filters2", "shift", "weights", "bias")}
        past_words = np.full(self.embedding.shape, 1e-2, np.float32)

        def step(name, value, gradient):
            past[name] = past[name] + gradient ** 2
            return value - rate * gradient / np.sqrt(past[name])

        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                sizes = np.array([len(texts[i]) for i in chosen])
                first = np.concatenate([[0], np.cumsum(sizes)])
                buckets = np.concatenate([texts[i] for i in chosen])
                responses = self.responses(buckets)
                place = np.stack([a + responses[a:b].argmax(axis=0) for a, b in zip(first, first[1:])])
                strongest = np.take_along_axis(responses, place, axis=0) + self.shift
                active = np.maximum(strongest, 0)
                error = (1 / (1 + np.exp(-(active @ self.weights + self.bias))) - labels[chosen]) / len(chosen)
                back = np.where(strongest > 0, error[:, None] * self.weights, 0).astype(np.float32)
                self.weights = step("weights", self.weights, error @ active).astype(np.float32)
                self.bias = float(step("bias", self.bias, error.sum()))
                self.shift = step("shift", self.shift, back.sum(axis=0)).astype(np.float32)
                changed, changes = [], []
                for i, width in enumerate(self.filters):
                    channels = slice(i * _FILTERS, (i + 1) * _FILTERS)
                    gradient = np.zeros_like(width)
                    for j in range(len(width)):
                        words = buckets[np.minimum(place[:, channels] + j, len(buckets) - 1)]
                        gradient[j] = np.einsum("tfs,tf->sf", self.embedding[words], back[:, channels])
                        changed.append(words.reshape(-1))
                        changes.append((back[:, channels, None] * width[j].T[None]).reshape(-1, _SIZE))
                    self.filters[i] = step(f"filters{i}", width, gradient)
                words, inverse = np.unique(np.concatenate(changed), return_inverse=True)
                gradient = np.zeros((len(words), _SIZE), np.float32)
                np.add.at(gradient, inverse, np.concatenate(changes))
                past_words[words] += gradient ** 2
                self.embedding[words] -= rate * gradient / np.sqrt(past_words[words])
                self.embedding[0] = 0


def _best_thresholds(scored: DataFrame) -> dict[str, float]:
    """For each language the threshold with the best F1 measure; the one nearest to 0.5 among equals.

    ``scored`` has the columns lang, toxicity, toxic and trained. Texts that the network was
    trained on only tell how many texts of each class the others stand for.
    """
    number = lambda toxic, rows: F.count_if((F.col("toxic") == toxic) & rows)
    unseen = ~F.col("trained")
    bins = (scored.filter("lang is not null").groupBy("lang", F.floor(F.col("toxicity") * SCORE_BINS).alias("bin"))
            .agg(number(1, unseen).alias("hits"), number(0, unseen).alias("wrong"),
                 number(1, F.lit(True)).alias("toxic"), number(0, F.lit(True)).alias("clean")))
    whole = Window.partitionBy("lang")
    down = whole.orderBy(F.desc("bin"))
    total = lambda name: F.sum(name).over(whole)
    # How many texts a text that is not toxic stands for, per toxic one; null without texts of both classes.
    weight = total("clean") * total("hits") / F.nullif(total("wrong") * total("toxic"), F.lit(0))
    bins = bins.select("lang", "bin", "hits", "wrong", weight.alias("weight")).filter("weight > 0 and hits + wrong > 0")
    hits = F.sum("hits").over(down)
    f1 = 2 * hits / (hits + F.col("weight") * F.sum("wrong").over(down) + total("hits"))
    # Every threshold between this bin and the next lower one that has texts separates them equally.
    low, high = (F.coalesce(F.lead("bin").over(down) + 1, F.lit(0)) / SCORE_BINS), F.col("bin") / SCORE_BINS
    threshold = F.when(F.lit(0.5).between(low, high), 0.5).otherwise((low + high) / 2)
    options = bins.select("lang", F.round(f1, 12).alias("f1"), threshold.alias("threshold"))
    best = options.groupBy("lang").agg(F.max_by("threshold", F.struct("f1", -F.abs(F.col("threshold") - 0.5))).alias("threshold"))
    return {r["lang"]: r["threshold"] for r in best.collect()}


def train(docs: DataFrame, labels: DataFrame, learned: Column | None = None, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit a model on at most ``per_class`` toxic and twice as many other labelled texts, and thresholds on all the rest.

    ``learned`` limits which labels may be used; it sees the column doc_id.
    """
    labels = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1))
    if learned is not None:
        labels = labels.filter(learned)
    shares = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = ToxicityModel.fresh()
    prior = shares.get(1, 0) / max(1, sum(shares.values()))
    odds = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    if len(shares) < 2:
        model.bias = float(odds)
        model.weights[:] = 0
        return model
    pick = lambda value, most: labels.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = pick(1, per_class).unionByName(pick(0, 2 * per_class))

    def hashed(batches):
        for batch in slices(batches):
            buckets, first = _buckets(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("toxic").cast(pa.int32()),
                 pa.array([buckets[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], names=["id", "toxic", "words"])

    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select("doc_id", "text", language.alias("lang"))
    chosen = texts.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.mapInArrow(hashed, "id string, toxic int, words binary").toArrow().sort_by([("id", "ascending")])
    words = [np.frombuffer(x, np.int32) for x in rows.column("words").to_pylist()]
    toxic = np.asarray(rows.column("toxic")).astype(np.float64)
    kept_out = np.arange(len(words)) % 5 == 0
    if not 0 < toxic[~kept_out].mean() < 1:
        kept_out[:] = False
    model.fit([w for w, out in zip(words, kept_out) if not out], toxic[~kept_out])
    # The sample holds more toxic texts than the corpus; move the scores back to the corpus's share.
    share = toxic[~kept_out].mean()
    model.bias += float(odds - np.log(share / (1 - share)))
    trained = docs.sparkSession.createDataFrame([(i,) for i in set(rows.column("id").filter(pa.array(~kept_out)).to_pylist())], "id string")
    # Texts are scored where they lie, so that only ids, languages and scores meet the labels.
    scored = (score_texts(texts, model).select("doc_id", "lang", "toxicity").join(labels, "doc_id")
              .join(F.broadcast(trained), F.col("doc_id").cast("string") == F.col("id"), "left"))
    model.thresholds = _best_thresholds(scored.select("lang", "toxicity", "toxic", F.col("id").isNotNull().alias("trained")))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` plus ``toxicity``, the score of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches):
            scores = shared.value.score(*_buckets(batch))
            names = [n for n in batch.schema.names if n != "toxicity"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(scores, pa.float64())], names=[*names, "toxicity"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "toxicity"]
    return docs.mapInArrow(score, ", ".join([*fields, "toxicity double"]))


def language_threshold(model: ToxicityModel, lang: Column) -> Column:
    """The threshold for a language, 0.5 for one without its own."""
    return F.coalesce(*[F.when(lang == name, F.lit(threshold)) for name, threshold in model.thresholds.items()], F.lit(0.5))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below their language's threshold, with their columns.

    Only texts go to the Python workers and only scores come back.
    """
    model = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([text], names=["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(*_buckets(part)) for part in parts)]))

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.filter(toxicity("text") < language_threshold(model, lang))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document of the corpus is; a fifth of the labels is held out from the fit."""
    root = folder.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    threshold = language_threshold(model, F.col("lang"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        threshold.alias("language_threshold"), (F.col("toxicity") >= threshold).alias("flagged"))
