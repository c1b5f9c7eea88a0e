"""Token ids equal those of the public library, and decoding gives the bytes back."""

import hashlib
import os
import random

import pytest
import tiktoken

from tablewright.llm import byte_pairs
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary):
    table = byte_pairs.read_vocabulary(vocabulary)
    ranks = dict(zip(table["piece"].to_pylist(), table["id"].to_pylist()))
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_ids_of_odd_texts(spark, vocabulary, library):
    draw = random.Random(5)
    texts = [None, "", " ", "\n\n  a", "it's we'll 12 345 !?", "naïve Straße — 日本語の文章 🙂🙂  x  y\x1c\x85z", "<|endoftext|>",
             "a" * 5001, " " * 4000 + "b", "".join(draw.choices("ACGT", k=3000)), "".join(draw.choices("aeiounrst", k=700)),
             "the the the", "the the the",
             " ".join("".join(draw.choices("abcdeé", k=draw.randrange(1, 9))) for _ in range(300_000))]
    docs = documents(spark, texts).withColumnRenamed("source", "ids").withColumnRenamed("lang", "decoded")
    rows = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()
    nothing = byte_pairs.encode(docs.limit(0), vocabulary)
    assert byte_pairs.decode(nothing, vocabulary).count() == 0


def test_every_document_comes_back(spark, small_dir, library):
    found = {r.doc_id: r for r in byte_pairs.document_byte_pairs(spark, small_dir).collect()}
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids = library.encode_ordinary(doc.text or "")
        row = found[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
