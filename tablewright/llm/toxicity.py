"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody marks every toxic text, so texts without that mark are not taken as clean. The
classifiers are trained by non-negative positive-unlabelled learning: the risk on clean text
is the risk on unlabelled text less the share that toxic text contributes to it (the class
prior), and that difference is not allowed to fall below zero, which would reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sampling import about
from tablewright.llm.schemas import extended
from tablewright.llm.words import text_slices
from tablewright.session import read_table

# Texts used for training: confirmed toxic ones, and a sample of all texts taken as unlabelled.
TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 12000
FEATURES = 1024
LEAST_GAIN = 12.0
CLASSIFIERS = 3
GRAM = 5
_BUCKET_BITS = 20
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


class Model(NamedTuple):
    feature_of: np.ndarray  # per bucket: feature number, 0 for none
    weights: np.ndarray  # one row per classifier; column 0 is the constant


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every run of ``GRAM`` bytes inside a text, A-Z as a-z."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters, size = _FOLD[data], len(data) - GRAM + 1
    hashed = np.zeros(size, np.uint32)
    for i in range(GRAM):
        hashed = hashed * np.uint32(0x01000193) + letters[i:i + size]
    hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:size] == text[GRAM - 1:]
    return text[:size][inside], hashed[inside].astype(np.int64)


def _texts_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2 ** _BUCKET_BITS), np.int64)
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            text, bucket = gram_buckets(data, offsets)
            seen = np.unique(text << _BUCKET_BITS | bucket)
            toxic = rows.column("toxic").to_numpy()[seen >> _BUCKET_BITS]
            np.add.at(counts, (toxic, seen & 2 ** _BUCKET_BITS - 1), 1)
    used = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1, used]), pa.array(counts[0, used])],
                                     ["bucket", "toxic", "other"])


def _features(feature_of: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text, bucket = gram_buckets(data, offsets)
    feature = feature_of[bucket]
    known = np.flatnonzero(feature)
    pairs = np.unique(text[known] * (FEATURES + 1) + feature[known])
    return pairs // (FEATURES + 1), pairs % (FEATURES + 1)


def clean_risk(loss: np.ndarray, unlabelled: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """Estimated risk on clean text: that of all text less the toxic share's. ``unlabelled`` and
    ``toxic`` are each text's weight in the two samples."""
    return unlabelled @ loss - prior * (toxic @ loss)


def train(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int,
          steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of one logistic classifier; (text, feature) are the features each text has.

    ``toxic`` marks the confirmed toxic texts and ``unlabelled`` those drawn from all texts,
    whatever is known of them; a text may be in both samples.
    """
    times = np.random.default_rng(seed).poisson(1.0, len(toxic)).astype(float)
    toxic, unlabelled = (times * kind / max((times * kind).sum(), 1.0) for kind in (toxic, unlabelled))
    weights, first, second = (np.zeros(FEATURES + 1) for _ in range(3))
    for step in range(1, steps + 1):
        score = weights[0] + np.bincount(text, weights[feature], len(toxic))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)  # loss of calling a text clean
        clean_slope = (unlabelled - prior * toxic) * chance
        fits = clean_risk(as_clean, unlabelled, toxic, prior) >= 0
        slope = prior * toxic * (chance - 1) + clean_slope if fits else -clean_slope
        gradient = np.bincount(feature, slope[text], FEATURES + 1) + decay * weights
        gradient[0] = slope.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def learn(texts: DataFrame, labels: DataFrame) -> Model:
    """Train on ``texts`` (doc_id, text), of which ``labels`` (doc_id, toxic) confirms some as toxic.

    The class prior is the toxic share of the labelled documents. Repeated labels count once,
    as toxic if any says so. Without a toxic example every text later scores 0. Text is read
    for a sample of about ``TOXIC_SAMPLE`` and ``UNLABELLED_SAMPLE`` documents, and only
    their feature numbers reach the driver.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = texts.select("doc_id").distinct().join(marks, "doc_id", "left")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = Model(np.zeros(2 ** _BUCKET_BITS, np.int16), np.array([[-np.inf] + [0.0] * FEATURES]))
    if not toxic:
        return nothing
    confirmed = F.coalesce("toxic", F.lit(0))
    drawn = known.select(
        "doc_id", confirmed.alias("toxic"),
        about(UNLABELLED_SAMPLE, {0: sum(sizes.values())}, F.lit(0), "doc_id").cast("int").alias("unlabelled")).where(
        (F.col("unlabelled") == 1) | about(TOXIC_SAMPLE, {1: toxic}, F.col("toxic"), "doc_id"))
    # About 16,000 ids at most, so they can go to every task.
    sample = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "unlabelled", "text")
    buckets = sample.mapInArrow(_texts_per_bucket, "bucket long, toxic long, other long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    n_toxic, n_other = min(toxic, TOXIC_SAMPLE), min(sum(sizes.values()) - toxic, UNLABELLED_SAMPLE)
    # By how much more likely the count of toxic texts is if the n-gram marks them than by chance.
    expected = (F.col("other") + 0.5) * F.lit(n_toxic / (n_other + 1))
    gain = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    top = (buckets.where(F.col("toxic") > expected).where(gain > LEAST_GAIN)
           .orderBy(F.desc(gain), "bucket").limit(FEATURES).collect())
    feature_of = np.zeros(2 ** _BUCKET_BITS, np.int16)
    feature_of[[r["bucket"] for r in top]] = np.arange(1, len(top) + 1)

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                text, feature = _features(feature_of, data, offsets)
                ends = np.searchsorted(text, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("doc_id", "toxic", "unlabelled")), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))], ["doc_id", "toxic", "unlabelled", "features"])

    rows = sample.mapInArrow(numbers, "doc_id long, toxic int, unlabelled int, features array<int>").toArrow().sort_by("doc_id")
    found = rows.column("features").combine_chunks()
    lengths = found.value_lengths().to_numpy()
    text, feature = np.repeat(np.arange(len(lengths)), lengths), found.flatten().to_numpy()
    prior = toxic / (toxic + clean)
    samples = [rows.column(c).to_numpy() for c in ("toxic", "unlabelled")]
    weights = [train(text, feature, *samples, prior, seed) for seed in range(CLASSIFIERS)]
    return Model(feature_of, np.array(weights))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with score, from 0 to 1 and higher for text more likely toxic; only text is looked at.

    A NULL or empty text has the score of a text without any known feature. A column of
    ``docs`` named score is replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                text, feature = _features(model.feature_of, data, offsets)
                with np.errstate(over="ignore"):
                    scores = [1 / (1 + np.exp(-w[0] - np.bincount(text, w[feature], rows.num_rows))) for w in model.weights]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.mean(scores, axis=0))],
                                                 [*rows.schema.names, "score"])

    return docs.mapInArrow(run, extended(docs, "score double"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fifth of the ids is held out of learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
