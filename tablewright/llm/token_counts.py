"""Word-piece counts by linear longest-match, without building the pieces.

The vocabulary is a trie over bytes. Every node also stores where matching resumes when no
longer piece fits (its failure link) and how many pieces are finished by then, so each byte
of a word is looked at once. Pieces marked as word ends are told apart by giving the last
byte of a word a symbol of its own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.schemas import extended
from tablewright.session import read_table

WORD_END = "</w>"
LAST = 256  # added to the symbol of a word's last byte
# Runs of letters, single digits, runs of other signs, and English contractions.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
REMEMBERED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself where it is
    printable, otherwise the next free character from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """Symbols of every piece in a tokenizer file whose pieces mark word ends.

    Pieces with characters outside the byte alphabet are control tokens and are left out.
    """
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = []
    for piece in vocabulary:
        body = piece.removesuffix(WORD_END)
        if body and all(c in letters for c in body):
            symbols = [letters[c] for c in body]
            symbols[-1] += LAST * (body != piece)
            pieces.append(tuple(symbols))
    return pieces


class PieceCounter(dict):
    """Maps a word to its number of pieces; counts are kept for words seen lately.

    A word that the vocabulary cannot spell counts as one piece.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        super().__init__()
        self.step: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.step[node]:
                    self.step[node][symbol] = len(self.step)
                    self.step.append({})
                node = self.step[node][symbol]
            whole.add(node)
        self.resume = [-1] * len(self.step)
        self.done = [0] * len(self.step)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.step[parent].items():
                queue.append(node)
                if node in whole:
                    self.resume[node], self.done[node] = 0, 1
                    continue
                back, done = self.resume[parent], self.done[parent]
                while back >= 0 and symbol not in self.step[back]:
                    done += self.done[back]
                    back = self.resume[back]
                if back >= 0:
                    self.resume[node], self.done[node] = self.step[back][symbol], done

    def __missing__(self, word: str) -> int:
        symbols = list(word.encode("utf-8", "replace"))
        symbols[-1] += LAST
        node = count = 0
        for symbol in symbols:
            while node >= 0 and symbol not in self.step[node]:
                count += self.done[node]
                node = self.resume[node]
            if node < 0:
                break
            node = self.step[node][symbol]
        while node > 0:
            count += self.done[node]
            node = self.resume[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = count if node == 0 else 1
        return count


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with n_words and n_tokens for each whole text; 0 for a NULL or blank text.

    ``vocabulary`` is a tokenizer file on the driver. Its pieces (some megabytes whatever the
    documents) travel to the tasks with the function. Texts are lower-cased and NFC-normalised.
    Columns of ``docs`` named n_words or n_tokens are replaced.
    """
    docs = docs.drop("n_words", "n_tokens")
    pieces = read_pieces(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, split = PieceCounter(pieces), regex.compile(WORDS).findall
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text").to_pylist():
                found = split(unicodedata.normalize("NFC", text or "").lower())
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             [*batch.schema.names, "n_words", "n_tokens"])

    return docs.mapInArrow(run, extended(docs, "n_words long, n_tokens long"))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document.

    ``vocabulary`` defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
