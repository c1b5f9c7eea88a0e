"""Hashes of words and word shingles for whole Arrow text columns, without a loop over words.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D; A-Z counts as
a-z. Hashes are 64 bits, equal for equal words in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked through in slices of about this many bytes, so that the arrays of one
# slice (about 40 times its size) stay small. A longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _letter_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_VALUES = _letter_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and their inverses modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, min(2 * n, 1 << 21))
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers, _inverse_powers = tables
    return _powers[:n], _inverse_powers[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows: (rows, their UTF-8 bytes, byte offsets of each text).

    A missing text counts as empty.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
        stop = min(max(stop, at + 1), len(texts))
        yield (batch.slice(at, stop - at), data[bounds[at]:bounds[stop]],
               bounds[at:stop + 1] - bounds[at])
        at = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more at the end)."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    up, down = powers(len(data))
    sums = np.add.reduceat(_VALUES[data] * up, starts)
    return mixed(sums * down[starts]), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and each text's offsets.

    A text with fewer words, but at least one, has its whole sequence as the only shingle.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    at = first[:-1][text] + np.arange(offsets[-1]) - offsets[:-1][text]
    up, _ = powers(size + 1)
    total = np.minimum(counts, size).astype(np.uint64)[text] * np.uint64(_BASE)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.flatnonzero(counts[text] < size)
    for k in range(size):
        part = padded[at + k]
        part[short[counts[text[short]] <= k]] = 0
        total += part * up[k + 1]
    return mixed(total), offsets


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each text's offsets."""
    hashes, ends = shingle_hashes(*word_hashes(data, offsets), size)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[ends[:-1][ends[:-1] < ends[1:]]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], kept[ends]
