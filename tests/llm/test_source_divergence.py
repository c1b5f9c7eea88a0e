"""The audit equals the plain definition over dense tables of counts."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tablewright.llm.source_divergence import _counted_terms, divergence_audit
from tests.llm.helpers import documents


def plain(rows, min_docs):
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    words = {i: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[0])) for i, row in enumerate(rows)}
    out = set()
    for lang in {row[1] for row in rows}:
        own = [i for i, row in enumerate(rows) if row[1] == lang]
        seen = Counter(w for i in own for w in set(words[i]))
        kept = sorted(w for w, n in seen.items() if n >= min_docs)

        def shares(members):
            counts = Counter(w for i in members for w in words[i])
            total = sum(counts[w] for w in kept)
            return counts, {w: 1 + 10 ** 9 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}

        groups = {source: shares([i for i in own if rows[i][2] == source]) for source in {rows[i][2] for i in own}}
        usual = shares(own)[1]
        for source, (counts, p) in groups.items():
            def f(q, w):
                return (p[w] - q[w]) ** 2 // (p[w] + q[w])
            pairs = sorted((-sum(f(q, w) for w in kept), other.encode()) for other, (_, q) in groups.items() if other != source)
            terms = sorted((-f(usual, w), w.encode()) for w in kept if counts[w] and p[w] > usual[w])[:10]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_audit_equals_its_definition(spark):
    draw = random.Random(2)
    words = ["The", "cat", "DOG", "été", "Straße", "日本", "x-ray", "don't", "a1b", "rare", "É"] + [f"w{c}" for c in "abcdefghijklmnop"]
    rows = [(draw.choice([None, "", "1 2 3"]) if i % 17 == 0 else " ".join(draw.choices(words, k=draw.randrange(1, 30))),
             draw.choice(["en", "de", None, "en"]), draw.choice(["a", "b", "c", "é", None, "a"])) for i in range(200)]
    rows += [("only one document", "fr", "a"), ("and one more", "fr", "z")]
    docs = documents(spark, [r[0] for r in rows], lang=[r[1] for r in rows], source=[r[2] for r in rows])
    docs = docs.withColumns({"term_no": F.lit("x"), "count": F.lit(1)})
    found = [tuple(r) for r in divergence_audit(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 10)


def test_small_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a " * 500_000], lang=["en", "en"], source=["x", "y"])
    assert sorted(map(tuple, divergence_audit(docs).collect())) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert [r.value for r in divergence_audit(docs, min_docs=1).where("part = 'pair'").collect()] == [
        r[4] for r in sorted(plain([("a b", "en", "x"), ("a " * 500_000, "en", "y")], 1)) if r[2] == "pair"]
    assert divergence_audit(docs.limit(0)).count() == 0


def test_repeated_terms_of_a_source_are_listed_a_few_times():
    docs = pa.RecordBatch.from_pydict({"lang": ["en"] * 1000, "source": ["a"] * 1000, "text": ["The cat, the"] * 1000})
    counts, listed, texts = Counter(), Counter(), Counter()
    for row in (row for batch in _counted_terms(iter([docs])) for row in batch.to_pylist()):
        counts.update({term: row["weight"] for term in row["terms"]})
        listed.update(row["terms"])
        texts.update(dict(zip(row["terms"], row["docs"] or [])))
    assert counts == {"en\x00the": 2000, "en\x00cat": 1000}
    assert texts == {"en\x00the": 1000, "en\x00cat": 1000}
    assert max(listed.values()) <= 12
