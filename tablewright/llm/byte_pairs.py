"""Byte-level BPE: texts to token ids and back, as queries over token rows.

A text is cut into words by the vocabulary's split pattern. Every task keeps a small DuckDB
database with the merge table in its memory and works through the different words of a slice of
texts at once: each word is one row per token, neighbours are joined with the merge table, and
each word's leftmost pair of lowest rank becomes one token, again and again until no pair of any
word can be merged. Decoding joins the ids with the vocabulary and puts the pieces together in
order, also once for each different run of ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.schemas import extended
from tablewright.session import read_table

# English contractions, words, numbers and runs of other signs, each with a space before it,
# and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No word goes on over white space that follows another sign, so long texts are cut there.
WORD_BORDER = r"(?<=\S)(?=\s)"
BLOCK_CHARS = 1 << 20
# Words of about this many bytes of text are encoded together, which bounds a task's memory.
SLICE_BYTES = 4 << 20
LONG_WORD = 256

ENCODE_WORDS = """
WITH RECURSIVE state AS (
  SELECT word, pos, id, true AS open FROM tokens
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT word, pos, id, merged
     FROM (SELECT word, pos, id, lead(id) OVER (PARTITION BY word ORDER BY pos) AS next FROM state WHERE open)
     LEFT JOIN merges ON first = id AND second = next),
   lowest AS (SELECT word, min(merged::BIGINT * 65536 + pos) AS low FROM pairs GROUP BY word)
   SELECT word, if(pos > low % 65536, pos - 1, pos), if(pos = low % 65536, (low // 65536)::INT, id), low IS NOT NULL
   FROM pairs JOIN lowest USING (word)
   WHERE low IS NULL OR pos <> low % 65536 + 1))
SELECT word, id FROM state WHERE NOT open ORDER BY word, pos"""

# One step for long words. It merges all pairs of the lowest rank, in a run of equal tokens every
# other one, which is what merging the leftmost one comes to: a merge makes pairs of higher rank only.
MERGE_LONG_WORDS = """
CREATE OR REPLACE TABLE longer AS
WITH pairs AS MATERIALIZED (
  SELECT word, pos, id, merged
  FROM (SELECT word, row_number() OVER w AS pos, id, lead(id) OVER w AS next FROM longer WINDOW w AS (PARTITION BY word ORDER BY pos))
  LEFT JOIN merges ON first = id AND second = next),
lowest AS (SELECT word, min(merged) AS low FROM pairs GROUP BY word)
SELECT word, pos, if(merged = low, low, id) AS id, low IS NOT NULL AS open
FROM (SELECT *, pos - 1 - coalesce(max(if(merged = low, NULL, pos)) OVER (
        PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
      FROM pairs JOIN lowest USING (word))
WHERE run % 2 = 0"""

DECODE_RUNS = """
SELECT run, list(piece ORDER BY pos) AS pieces
FROM (SELECT run, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM runs) JOIN vocabulary USING (id)
GROUP BY run ORDER BY run"""


def read_vocabulary(path: str) -> pa.Table:
    """(id, piece) from a file of base64 pieces and their ranks, which are the ids.

    Every piece of more than one byte must be built from pieces of lower rank.
    """
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return pa.table({"id": pa.array([int(rank) for _, rank in entries], pa.int32()),
                     "piece": pa.array([base64.b64decode(piece) for piece, _ in entries], pa.binary())})


def merge_table(vocabulary: pa.Table) -> pa.Table:
    """(first, second, merged): every two ids whose pieces together are a piece."""
    ids = dict(zip(vocabulary["piece"].to_pylist(), vocabulary["id"].to_pylist()))
    found = [(ids[piece[:i]], ids[piece[i:]], merged) for piece, merged in ids.items()
             for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
    return pa.table({name: pa.array(column, pa.int32())
                     for name, column in zip(("first", "second", "merged"), zip(*found) if found else ([], [], []))})


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """A database in this task's memory only; it never writes to disk."""
    db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        db.register("given", table)
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
    return db


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _buffers(column: pa.Array, kind: pa.DataType) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary column."""
    column = column.cast(kind)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return offsets, np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)


class WordEncoder:
    """Encodes word columns with one database that holds the merge table."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self.db = _database(merges=merges)
        self.byte_ids = np.zeros(256, np.int32)
        for piece, number in zip(vocabulary["piece"].to_pylist(), vocabulary["id"].to_pylist()):
            if len(piece) == 1:
                self.byte_ids[piece[0]] = number

    def _tokens(self, offsets: np.ndarray, data: np.ndarray, chosen: np.ndarray) -> pa.Table:
        lengths = (offsets[1:] - offsets[:-1])[chosen]
        at = _ranges(offsets[:-1][chosen], lengths)
        return pa.table({"word": np.repeat(chosen, lengths).astype(np.int32),
                         "pos": (at - np.repeat(offsets[:-1][chosen], lengths)).astype(np.int32),
                         "id": self.byte_ids[data[at]]})

    def _long(self, tokens: pa.Table) -> list[pa.Table]:
        self.db.register("given", tokens)
        self.db.execute("CREATE OR REPLACE TABLE longer AS SELECT *, true AS open FROM given")
        done = []
        while self.db.sql("SELECT count(*) FROM longer").fetchall() != [(0,)]:
            self.db.execute(MERGE_LONG_WORDS)
            done.append(self.db.sql("SELECT word, id FROM longer WHERE NOT open ORDER BY word, pos").to_arrow_table())
            self.db.execute("DELETE FROM longer WHERE NOT open")
        return done

    def __call__(self, words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        coded = words.combine_chunks().dictionary_encode()
        offsets, data = _buffers(coded.dictionary, pa.large_binary())
        long = np.diff(offsets) > LONG_WORD
        self.db.register("tokens", self._tokens(offsets, data, np.flatnonzero(~long)))
        parts = [self.db.sql(ENCODE_WORDS).to_arrow_table()]
        if long.any():
            parts += self._long(self._tokens(offsets, data, np.flatnonzero(long)))
        word, ids = (np.concatenate([part[name].to_numpy() for part in parts]) for name in ("word", "id"))
        counts = np.bincount(word, minlength=len(coded.dictionary))
        starts = np.zeros(len(counts), np.int64)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        starts[word[heads]] = heads
        uses = coded.indices.to_numpy()
        return ids[_ranges(starts[uses], counts[uses])], counts[uses]


def _row_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_BYTES`` in ``column``; a larger value is a run of its own."""
    sizes = np.cumsum([len(value.as_buffer() or b"") if value.is_valid else 0 for value in batch.column(column)])
    at = 0
    while at < batch.num_rows:
        begun = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, begun + SLICE_BYTES, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def _blocks(text: str, border: regex.Pattern) -> Iterator[tuple[int, int]]:
    """Ranges of a text that end where a word ends."""
    at = 0
    while at < len(text):
        cut = border.search(text, at + BLOCK_CHARS) if len(text) - at > BLOCK_CHARS else None
        stop = cut.start() if cut else len(text)
        yield at, stop
        at = stop


def _encoded(vocabulary: pa.Table, merges: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, split, border = WordEncoder(vocabulary, merges), regex.compile(WORDS).findall, regex.compile(WORD_BORDER)
        for batch in batches:
            for rows in _row_slices(batch, "text"):
                ids, lengths = [np.zeros(0, np.int32)], np.zeros(rows.num_rows, np.int64)
                words, owners, waiting = [], [], 0

                def flush():
                    found, counts = encode(pa.chunked_array(words, pa.string()))
                    ids.append(found)
                    np.add.at(lengths, np.repeat([i for i, _ in owners], [n for _, n in owners]), counts)

                for i, text in enumerate(rows.column("text")):
                    text = text.as_py() or ""
                    for start, stop in _blocks(text, border):
                        words.append(pa.array(split(text, start, stop), pa.string()))
                        owners.append((i, len(words[-1])))
                        waiting += stop - start
                        if waiting >= SLICE_BYTES:
                            flush()
                            words, owners, waiting = [], [], 0
                if words:
                    flush()
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))],
                    [*rows.schema.names, "ids"])
    return run


def _decoded(vocabulary: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = _database(vocabulary=vocabulary)
        opens = np.zeros(max(vocabulary["id"].to_pylist(), default=0) + 1, bool)
        opens[[i for i, piece in zip(vocabulary["id"].to_pylist(), vocabulary["piece"].to_pylist()) if piece[:1] == b" "]] = True
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                lists = rows.column("ids").fill_null([])
                ids = np.ascontiguousarray(lists.flatten().to_numpy(), np.int32)
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                # Runs of ids begin at each text and at each piece that opens with a space.
                begins = opens[ids]
                begins[ends[:-1][ends[:-1] < len(ids)]] = True
                starts = np.append(np.flatnonzero(begins), len(ids))
                runs = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                             [None, pa.py_buffer(starts * 4), pa.py_buffer(ids)]).dictionary_encode()
                places, data = _buffers(runs.dictionary, pa.large_binary())
                db.register("runs", pa.table({"run": np.arange(len(runs.dictionary)), "ids": pa.LargeListArray.from_arrays(
                    pa.array(places // 4), pa.array(data.view(np.int32)))}))
                pieces = db.sql(DECODE_RUNS).to_arrow_table()["pieces"].combine_chunks()
                offsets, text = _buffers(pieces.flatten(), pa.large_binary())
                run_ends = offsets[np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())]).astype(np.int64)]
                uses = runs.indices.to_numpy()
                sizes = np.diff(run_ends)[uses]
                whole = text[_ranges(run_ends[:-1][uses], sizes)]
                text_ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, ends)]
                decoded = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(text_ends), pa.py_buffer(whole)])
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded.cast(pa.binary())], [*rows.schema.names, "decoded"])
    return run


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the token ids of each whole text (``ids``); no ids for a NULL or empty text.

    ``vocabulary`` is a file of ranks on the driver; its tables (a few megabytes whatever the
    documents) travel to the tasks with the function. A column ``ids`` of ``docs`` is replaced.
    Very long texts are split into words block by block. Special tokens are ordinary text.
    """
    docs, pieces = docs.drop("ids"), read_vocabulary(vocabulary)
    return docs.mapInArrow(_encoded(pieces, merge_table(pieces)), extended(docs, "ids array<int>"))


def decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the bytes that its token ids stand for (``decoded``); NULL ids give none.

    Ids must be in the vocabulary. A column ``decoded`` of ``docs`` is replaced.
    """
    docs = docs.drop("decoded")
    return docs.mapInArrow(_decoded(read_vocabulary(vocabulary)), extended(docs, "decoded binary"))


def document_byte_pairs(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and digests of its ids and of the bytes they decode to.

    ``vocabulary`` defaults to byte_bpe_multi_50k.tiktoken in the folder named by TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
