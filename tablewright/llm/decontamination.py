"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so their MinHash sketches would never meet.
Items are therefore partitioned by size, and for each partition the documents are cut into
overlapping windows about twice as long as its items: an item that stands in a document is
then at least a fifth of some window's shingles. Windows that share a register with an item
of their partition are candidates, and the item's shingles are looked up in the whole
document to decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import distinct_shingles, mixed, shingle_hashes, text_slices, word_hashes
from tablewright.session import read_table

HASHES = 64
# Benchmark items are compared with all documents in blocks whose index takes at most this many
# bytes, which is what travels to each task at a time. An item has a register and an owner for
# each hash function, and at most one eight-byte shingle for every two characters.
BLOCK_BYTES = 64_000_000
ITEM_BYTES = 16 * HASHES
_SEEDS = mixed(np.arange(501, 501 + HASHES, dtype=np.uint64)) | np.uint64(1)


class Partition(NamedTuple):
    """Items whose shingle count is over half of ``reach`` and at most ``reach``."""
    size: int  # words per shingle
    reach: int
    ids: list[int]
    shingles: list[np.ndarray]
    registers: np.ndarray  # one row per hash function, sorted
    owners: np.ndarray  # the item of each register


def partitions(ids: list[int], texts: list[str], size: int) -> list[Partition]:
    """Index items by size. One with fewer than ``size`` words is one shingle of that many."""
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    grouped: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
    at = 0
    for _, data, offsets in text_slices(batch):
        counts = np.diff(word_hashes(data, offsets)[1])
        shingles, ends = distinct_shingles(data, offsets, size)
        for i, n in enumerate(counts.tolist()):
            own = shingles[ends[i]:ends[i + 1]]
            if len(own):
                key = (min(n, size), 1 << (len(own) - 1).bit_length())
                grouped.setdefault(key, []).append((ids[at + i], own))
        at += len(counts)
    found = []
    for (width, reach), items in grouped.items():
        lengths = np.array([len(own) for _, own in items])
        together = np.concatenate([own for _, own in items])
        minima = np.array([np.minimum.reduceat(together * seed, np.cumsum(lengths) - lengths) for seed in _SEEDS])
        order = np.argsort(minima, axis=1)
        found.append(Partition(width, reach, [i for i, _ in items], [own for _, own in items],
                               np.take_along_axis(minima, order, 1), order))
    return found


def _window_minima(hashed: np.ndarray, starts: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum over each block and the one after it, unless a text ends between them."""
    blocks = np.minimum.reduceat(hashed, starts)
    joined = blocks.copy()
    joined[:-1] = np.where(last[:-1], blocks[:-1], np.minimum(blocks[:-1], blocks[1:]))
    return joined


def _search(index: list[Partition], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, first = word_hashes(data, offsets)
                hits: list[tuple[int, int, int, int]] = []
                for size in {part.size for part in index}:
                    shingles, ends = shingle_hashes(words, first, size)
                    if len(shingles):
                        for part in (part for part in index if part.size == size):
                            hits += _hits(part, shingles, ends, percent)
                row = np.array([h[0] for h in hits], np.int64)
                columns = [rows.column(c).take(pa.array(row)) for c in ("doc_id", "doc_key")]
                columns += [pa.array([h[k] for h in hits], pa.int64()) for k in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_key", "item_id", "found", "item_shingles"])
    return run


def _hits(part: Partition, shingles: np.ndarray, ends: np.ndarray, percent: int) -> Iterator[tuple[int, int, int, int]]:
    lengths = np.diff(ends)
    blocks = -(-lengths // part.reach)
    text = np.repeat(np.arange(len(lengths)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = ends[:-1][text] + number * part.reach
    last = number == blocks[text] - 1
    pairs = []
    for seed, registers, owners in zip(_SEEDS, part.registers, part.owners):
        minima = _window_minima(shingles * seed, starts, last)
        low = np.searchsorted(registers, minima, "left")
        met = np.searchsorted(registers, minima, "right") - low
        ranks = np.arange(met.sum()) - np.repeat(np.cumsum(met) - met, met)
        pairs.append(np.repeat(text, met) * len(part.ids) + owners[np.repeat(low, met) + ranks])
    for pair in np.unique(np.concatenate(pairs)).tolist():
        doc, item = divmod(pair, len(part.ids))
        wanted = part.shingles[item]
        found = int(np.isin(wanted, shingles[ends[doc]:ends[doc + 1]]).sum())
        if 100 * found >= percent * len(wanted):
            yield doc, part.ids[item], found, len(wanted)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, taken = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct().toLocalIterator():
        needed = ITEM_BYTES + 4 * len(row["text"])
        if ids and taken + needed > BLOCK_BYTES:
            yield ids, texts
            ids, texts, taken = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        taken += needed
    yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Which documents hold ``percent`` or more of a benchmark item's ``size``-word shingles.

    Returns doc_id, doc_key (xxhash64 of doc_id and text), item_id, found and item_shingles, a row
    for each document and item. Items and documents without a word match nothing. An item of
    fewer than ``size`` words matches where its words stand in this order. Repeated documents
    and items are reported as often as they occur; an item with a NULL id or text is ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    schema = "doc_id long, doc_key long, item_id long, found long, item_shingles long"
    leaks = None
    for ids, items in _blocks(benchmark):
        part = texts.mapInArrow(_search(partitions(ids, items, size), percent), schema)
        leaks = part if leaks is None else leaks.union(part)
    return leaks


def drop_leaked(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark, size, percent).select(F.col("doc_key").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64("doc_id", "text") == F.col("_leaked"), "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("doc_key")
