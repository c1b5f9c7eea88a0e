"""How far the word use of each source lies from the other sources of its language.

Texts become sparse vectors of exact term counts, texts of one source that lie together in a
common one. Terms carry their language, so one vectorizer keeps a vocabulary of its own for every
language. Group sums of the vectors give each source's counts, and every source gets a smoothed
probability for every kept term of its language. Two
sources are compared on the terms that both have; what the others add follows from how often a
source has terms of each count, so absent terms are never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.words import text_slices
from tablewright.session import checkpoint_root, read_table, shared_path

LARGEST_VOCABULARY = 2 ** 31 - 1
BORDER = "\x00"  # between language and term; no term has it
SCALE = 1_000_000_000
# Texts of about this many bytes are counted together.
SLICE_BYTES = 1 << 23
# Terms in a row of the stored table at most, so that readers can take many rows at once.
ROW_TERMS = 500

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_IN_TERM = np.ones(256, bool)  # all signs but the ASCII ones that are no letters
_IN_TERM[:128] = [chr(i).isalpha() for i in range(128)]


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in order, with A-Z as small letters, and the text of each."""
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    first = np.searchsorted(np.flatnonzero(begins), offsets)
    letters = _SMALL[data[inside]]
    bounds = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.repeat(np.arange(len(offsets) - 1), np.diff(first))


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of each language and source within a slice of texts, as lists of different terms.

    The count of a term is the sum of ``weight`` over the rows that list it. Rows of ``docs`` list
    every term once, with the number of texts that have it; the others, whose weights are powers of
    two, make up the rest of the counts.
    """
    for batch in batches:
        for rows, data, offsets in text_slices(batch, size=SLICE_BYTES):
            terms, text = _terms(data, offsets)
            lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
            sources = len(source.dictionary)
            group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
            in_text, times = np.unique(text << 32 | terms.indices.to_numpy(), return_counts=True)
            found, place = np.unique(group[in_text >> 32] << 32 | in_text & 2 ** 32 - 1, return_inverse=True)
            docs = np.bincount(place, minlength=len(found))
            more = np.bincount(place, times, len(found)).astype(np.int64) - 1
            langs = lang.dictionary.take(pa.array((found >> 32) // max(sources, 1))).cast(pa.large_string())
            marked = pc.binary_join_element_wise(langs, terms.dictionary.take(pa.array(found & 2 ** 32 - 1)),
                                                 pa.scalar(BORDER, pa.large_string())).cast(pa.string())
            for bit in range(-1, int(more.max(initial=0)).bit_length()):
                listed = np.flatnonzero(more >> bit & 1) if bit >= 0 else np.arange(len(found))
                owner = found[listed] >> 32
                starts = np.union1d(np.flatnonzero(np.diff(owner, prepend=-1)), np.arange(0, len(listed), ROW_TERMS))
                bounds = pa.array(np.append(starts, len(listed)).astype(np.int32))
                owner = owner[starts]
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(owner // max(sources, 1))), source.dictionary.take(pa.array(owner % max(sources, 1))),
                     pa.array(np.full(len(owner), 1 << max(bit, 0), np.int64)), pa.ListArray.from_arrays(bounds, marked.take(pa.array(listed))),
                     pa.ListArray.from_arrays(bounds, pa.array(docs)) if bit < 0 else pa.nulls(len(owner), pa.list_(pa.int64()))],
                    ["lang", "source", "weight", "terms", "docs"])


def term_counts(docs: DataFrame, min_docs: int = 10) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``min_docs`` documents of their language, and how often each source has them.

    Returns the vocabulary (term_no, lang, term) and the counts above 0 (lang, source, term_no,
    count). The vocabulary is gathered by the vectorizer: it grows with the different frequent
    words of the languages, not with the documents.
    """
    spark = docs.sparkSession
    path = shared_path(spark, "terms", uuid.uuid4().hex)
    # Both passes over the terms, for the vocabulary and for the vectors, read them from this table.
    (docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
     .mapInArrow(_counted_terms, "lang string, source string, weight long, terms array<string>, docs array<long>").write.parquet(path))
    texts = spark.read.parquet(path)
    frequent = (texts.where("docs is not null").select(F.inline(F.arrays_zip("terms", "docs"))).groupBy("terms")
                .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select(F.array("terms").alias("terms")))
    # The border itself is a term too, so that a vocabulary is never empty.
    border = spark.range(1).select(F.array(F.lit(BORDER)).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=LARGEST_VOCABULARY).fit(frequent.union(border))
    terms = pa.array(model.vocabulary, pa.string())
    vocabulary = spark.createDataFrame(pa.table({"term_no": pa.array(range(len(terms)), pa.int32()), "marked": terms})).where(
        F.col("marked") != BORDER).select(
        "term_no", F.substring_index("marked", BORDER, 1).alias("lang"), F.substring_index("marked", BORDER, -1).alias("term"))
    # A row lists different terms, so its vector has a 1 for each that is kept.
    counts = (model.transform(texts).select("lang", "source", "weight", F.explode(F.unwrap_udt("vector")["indices"]).alias("term_no"))
              .groupBy("lang", "source", "term_no").agg(F.sum("weight").alias("count")))
    return vocabulary, counts


def probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exact for totals of any size."""
    share = (count + 2).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", share, (total + 2 * terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q)) of two scaled probabilities."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of every two sources over all terms of their language.

    ``groups`` has lang, source, terms (kept terms of the language), own (those that the source
    has) and p0 (the probability of an absent term); ``counts`` has lang, source, term_no, p and p0.
    """
    def side(df: DataFrame, name: str, *columns: str, on: tuple[str, ...] = ("lang",)) -> DataFrame:
        return df.select(*on, *[F.col(c).alias(f"{c}_{name}") for c in columns])

    p_a, p_b, p0_a, p0_b = (F.col(c) for c in ("p_a", "p_b", "p0_a", "p0_b"))
    keys = ["lang", "source_a", "source_b"]
    pairs = side(groups, "a", "source", "terms", "own", "p0").join(
        side(groups, "b", "source", "own", "p0"), "lang").where("source_a < source_b")
    # A source's terms against a source without them: only how many have each probability counts.
    spread = counts.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    alone = (side(spread, "a", "source", "p", "n").join(side(groups, "b", "source", "p0"), "lang").where("source_a <> source_b")
             .groupBy("lang", F.least("source_a", "source_b").alias("source_a"), F.greatest("source_a", "source_b").alias("source_b"))
             .agg(F.sum(F.col("n_a") * divergence(p_a, p0_b)).alias("alone")))
    # Terms of both sources: their divergence in place of what the other parts count for them.
    shared = (side(counts, "a", "source", "p", "p0", on=("lang", "term_no"))
              .join(side(counts, "b", "source", "p", "p0", on=("term_no",)), "term_no")
              .where("source_a < source_b").groupBy(*keys)
              .agg(F.sum(divergence(p_a, p_b) - divergence(p_a, p0_b) - divergence(p0_a, p_b) + divergence(p0_a, p0_b)).alias("shared")))
    absent = (F.col("terms_a") - F.col("own_a") - F.col("own_b")) * divergence(p0_a, p0_b)
    value = sum((F.coalesce(part, F.lit(0)) for part in (F.col("alone"), F.col("shared"))), F.coalesce(absent, F.lit(0)))
    found = pairs.join(alone, keys, "left").join(shared, keys, "left").select(*keys, value.alias("value"))
    return found.select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value").union(
        found.select("lang", "source_b", "source_a", "value"))


def divergence_audit(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Each source against the others of its language, and the terms that set it apart.

    One row per (lang, source, part, item): part ``pair`` has every other source, part ``term``
    the ``top_terms`` terms that the source uses more than its language does, both with their
    divergence as ``value`` and ranked from 1 by falling value, ties by item. NULL text, language
    and source count as empty. A source without any kept term is still compared with the others.
    """
    checkpoint_root(docs.sparkSession)
    vocabulary, counts = term_counts(docs, min_docs)
    vocabulary, counts = vocabulary.checkpoint(), counts.checkpoint()
    sources = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("own"))
    groups = sources.join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "total", "own"])
    absent = F.when(F.col("terms") > 0, probability(F.lit(0), F.col("total"), F.col("terms")))
    groups = groups.withColumn("p0", absent).checkpoint()
    known = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term_no", probability(F.col("count"), F.col("total"), F.col("terms")).alias("p"), "p0")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = (counts.groupBy("lang", "term_no").agg(F.sum("count").alias("count")).join(whole, "lang")
             .select("term_no", probability(F.col("count"), F.col("total"), F.col("terms")).alias("q")))
    terms = (known.join(usual, "term_no").where("p > q").join(vocabulary.select("term_no", "term"), "term_no")
             .select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_pairs(groups, known).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    tops = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.select(columns).union(tops.select(columns))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence audit of all documents."""
    return divergence_audit(read_table(spark, folder, "documents"))
