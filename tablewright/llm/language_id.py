"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three letters,
word ends included) in falling order of frequency. A text is given the language whose
profile is nearest by out-of-place distance: how far each of the text's own most frequent
n-grams stands from its place in the profile, or the full profile length if it is missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.schemas import extended
from tablewright.session import read_table

PROFILE_SIZE = 300
HELD_GRAMS = 4_000_000
UNKNOWN = "und"
_SPACE = 32


class Profiles(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # sorted codes of all n-grams of any profile
    ranks: np.ndarray  # per n-gram and language: its place, PROFILE_SIZE if missing


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letter n-grams in ``text`` in ascending order, and how often each occurs."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.where(_letters()[points], points, _SPACE)
    gap = points == _SPACE
    points = points[~(gap & np.concatenate([[False], gap[:-1]]))]
    gap = points == _SPACE
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[~gap[1:-1]]
    codes = np.concatenate([points[~gap], pairs, triples])
    codes.sort()
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(np.concatenate([starts, [len(codes)]]))


def classify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and a score from 0 to 1, higher for a smaller distance."""
    codes, counts = gram_counts(text or "")
    if not len(codes) or not profiles.languages:
        return UNKNOWN, 0.0
    own = codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == own)[:, None], profiles.ranks[at], PROFILE_SIZE)
    away = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(own))[:, None]), PROFILE_SIZE).sum(axis=0)
    best = int(np.argmin(away))
    return profiles.languages[best], float(1 - away[best] / (PROFILE_SIZE * len(own)))


def _gram_sums(found: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    for lang, texts in found.items():
        codes, place = np.unique(np.concatenate([codes for codes, _ in texts]), return_inverse=True)
        sums = np.bincount(place, np.concatenate([counts for _, counts in texts]), len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(sums)], ["lang", "gram", "n"])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in each language, in parts: a task holds about ``HELD_GRAMS`` at a time."""
    found, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            found[lang].append(gram_counts(text))
            held += len(found[lang][-1][0])
            if held >= HELD_GRAMS:
                yield from _gram_sums(found)
                found, held = defaultdict(list), 0
    yield from _gram_sums(found)


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.where("lang is not null and text is not null").select("lang", "text")


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles from all rows of (text, lang).

    Rows without a language are ignored; without any labelled text there are no profiles.
    What reaches the driver is ``PROFILE_SIZE`` n-grams per language.
    """
    grams = (_labelled(labelled).mapInArrow(_count_by_language, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = grams.withColumn("place", place).where(F.col("place") < PROFILE_SIZE).collect()
    languages = sorted({r["lang"] for r in top})
    codes = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(codes), len(languages)), PROFILE_SIZE)
    for r in top:
        ranks[np.searchsorted(codes, r["gram"]), languages.index(r["lang"])] = r["place"]
    return Profiles(languages, codes, ranks)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with lang_pred and score; only ``text`` is looked at.

    A NULL text or one without a letter is ``und`` with score 0. Columns of ``docs`` named
    lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(text, profiles) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, extended(docs, "lang_pred string, score double"))


def least_scores(labelled: DataFrame, profiles: Profiles) -> dict[str, float]:
    """Per language the score below which a text is in another one that has no profile.

    It is two thirds of what 99 in 100 labelled texts reach (all of them where there are fewer):
    texts in languages without a profile mostly get less than half.
    """
    found = identify(_labelled(labelled), profiles).where("lang = lang_pred")
    reached = found.groupBy("lang").agg(F.percentile_approx("score", 0.01).alias("score"))
    return {r["lang"]: r["score"] * 2 / 3 for r in reached.collect()}


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no recognisable language, NULL ``lang`` filled by prediction.

    A text goes if it has no letter, nothing in common with any profile or a score clearly
    below that of labelled texts in its nearest language. Profiles are learned from the
    documents' own language labels. If there are none, no text can be judged and only texts
    without a letter go.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = [F.lit(x) for pair in least_scores(docs, profiles).items() for x in pair]
    least = F.coalesce(F.create_map(*known)[F.col("lang_pred")], F.lit(0.0)) if known else F.lit(0.0)
    named = identify(docs, profiles).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > least))
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one third of the ids is held out of learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
