"""Near duplicates, repeated passages, line deduplication and benchmark leaks against plain definitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import decontamination, line_dedup, near_duplicates, repeats
from tablewright.llm.graph import connected_components
from tests.llm.helpers import documents, lowest_linked, shingles


def words(draw, n, vocabulary=5000):
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Invented texts: families of copies with more and more words changed, and odd ones."""
    draw = random.Random(5)
    texts = []
    for family in range(12):
        base = words(draw, draw.choice([4, 9, 30, 120, 700]))
        for copy in range(draw.choice([1, 2, 9])):
            changed = list(base)
            for _ in range(int(len(base) * copy * 0.006)):
                changed[draw.randrange(len(changed))] = "changed%d" % draw.randrange(10 ** 6)
            texts.append(" ".join(changed))
    return texts + [None, "", " \t\n", "One", "one", "two words", "TWO words", "two  Words", "été Été", texts[0], texts[0].upper()]


def test_near_duplicate_groups_equal_all_pairs(spark, copies):
    draw = random.Random(1)
    ids = draw.sample(range(1000), len(copies))
    rows = list(zip(ids, copies))
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, rows), 4).collect()}
    assert [found[i].component_id for i in ids] == lowest_linked(rows, 4, 80)
    assert [found[i].n_shingles for i in ids] == [len(shingles(text, 4)) for text in copies]


def test_large_family_keeps_links_that_its_hub_misses(spark):
    draw = random.Random(2)
    base = words(draw, 60)
    texts = []
    for _ in range(150):
        changed = list(base)
        for place in draw.sample(range(60), draw.choice([0, 1, 2, 2, 3])):
            changed[place] = f"new{draw.randrange(10 ** 6)}"
        texts.append(" ".join(changed))
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == lowest_linked(rows, 5, 80)


def test_one_row_per_group_stays(spark):
    text = "a b c d e f g h i j"
    docs = documents(spark, [(5, text), (3, text.upper()), (3, text.upper()), (None, text), (7, None), (8, ""), (9, "other words")])
    kept = near_duplicates.keep_one_per_group(docs.withColumn("node", F.lit(1)).withColumn("group", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9]
    assert kept.columns == [*docs.columns, "node", "group"]
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


def test_estimate_follows_similarity():
    draw = np.random.default_rng(3)
    for common in (0, 500, 900):
        shared = draw.integers(0, 2 ** 63, common).astype(np.uint64)
        sets = [np.sort(np.concatenate([shared, draw.integers(0, 2 ** 63, 1000 - common).astype(np.uint64)])) for _ in range(2)]
        a, b = (near_duplicates.sketch(s, np.array([0])) for s in sets)
        size = np.array([1000.0])
        assert abs(near_duplicates.estimate_jaccard(a, b, size, size)[0] - common / (2000 - common)) < 0.15


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_few_links_stay_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
        assert found.where("node > component").rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert dict(found.collect()) == {i: 0 for i in range(21)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def without_repeats(rows):
    """The definition: cut every 50-byte string that starts in a document with a smaller id."""
    earlier, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(strings) if s in earlier for j in range(i, i + 50)}
        out[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
        earlier |= set(strings)
    return out


def test_repeated_passages_equal_definition(spark):
    draw = random.Random(4)
    passages = [" ".join(words(draw, 25)) for _ in range(6)] + ["a" * 70, "é" * 40, "ab" * 60, "x" * 49, "y" * 50]
    texts = [None, "", "short"]
    for _ in range(80):
        parts = [draw.choice(passages)[draw.randrange(9):draw.choice([None, -3])] if draw.random() < 0.6 else " ".join(words(draw, 12))
                 for _ in range(draw.randrange(1, 6))]
        texts.append("".join(parts))
    texts += [texts[9], texts[9], passages[6] * 400]
    rows = list(zip(draw.sample(range(-50, 1000), len(texts)), texts))
    found = repeats.remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == without_repeats(rows)


def test_rows_with_equal_or_missing_ids_are_not_earlier(spark):
    text = "the same long passage stands in every one of these rows here"
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, "and " + text)])
    assert sorted((str(r.doc_id), len(r.kept)) for r in repeats.remove_repeats(docs.withColumn("block", F.lit(0))).collect()) == [
        ("1", len(text)), ("1", len(text)), ("2", 4), ("None", len(text))]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_equal_suffixes_group_by_fifty_bytes():
    draw = np.random.default_rng(1)
    body = np.concatenate([draw.integers(97, 99, 3000), np.full(400, 97), draw.integers(97, 99, 60)]).astype(np.uint8)
    body = np.concatenate([body, body[100:900]])
    start = np.arange(len(body) - 50)
    groups = repeats.equal_suffixes(body, start)
    strings = [body[i:i + 50].tobytes() for i in start]
    first = {}
    assert all(groups[first.setdefault(s, i)] == groups[i] for i, s in enumerate(strings))
    assert len(set(groups.tolist())) == len(first)


@pytest.mark.parametrize("broadcast", [0, line_dedup.BROADCAST_LINES])
def test_widespread_lines_go_and_copies_stay_whole(spark, monkeypatch, broadcast):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast)
    # Invented pages: a notice on all sites, a line on two, and one page copied to every site.
    texts = [f"own line number {i} of this page\n  All rights reserved  \n\nseen twice {i // 2}" for i in range(12)]
    texts += ["a page that was copied to every site"] * 12 + [None, "", "All rights reserved"]
    docs = documents(spark, texts, source=[f"s{i % 12}" for i in range(24)] + [None, "s1", "s1"])
    rows = {r.doc_id: r for r in line_dedup.drop_widespread_lines(docs.withColumn("line_key", F.lit(0)), min_sites=10).collect()}
    assert rows[3].text == "own line number 3 of this page\n\nseen twice 1" and (rows[3].n_lines, rows[3].n_removed) == (4, 1)
    assert rows[15].text == texts[15] and rows[15].n_removed == 0
    assert (rows[24].text, rows[25].text, rows[26].text) == (None, "", "All rights reserved")
    assert line_dedup.drop_widespread_lines(docs.limit(0)).count() == 0


def test_widespread_lines_go_however_long_they_are(spark):
    # Invented pages: a long notice on every site beside a few words of each page's own.
    notice = "this notice stands on every site " * 10
    texts = [f"{notice}\nown {i}\n\n{notice}" for i in range(12)] + [f"{notice}\n \t\n{notice}"]
    docs = documents(spark, texts, source=[f"s{i}" for i in range(13)])
    rows = {r.doc_id: r for r in line_dedup.drop_widespread_lines(docs).collect()}
    assert [(rows[i].text, rows[i].n_removed) for i in range(12)] == [(f"own {i}\n", 2) for i in range(12)]
    assert (rows[12].text, rows[12].n_removed) == (texts[12], 0)


@pytest.mark.parametrize("sites", [9, 10, 11, 60])
def test_line_spread_is_exact_near_the_limit(spark, sites):
    docs = documents(spark, ["on many sites"] * sites * 2, source=[f"s{i % sites}" for i in range(2 * sites)])
    assert line_dedup.widespread_lines(docs, 10).count() == (sites >= 10)


def test_leaks_equal_exact_containment(spark):
    draw = random.Random(6)
    items = [" ".join(words(draw, n)) for n in (1, 3, 4, 5, 6, 12, 33, 40, 90, 300)] + [None, "", " "]
    texts = [None, "", "w1"]
    for item in items[:10]:
        cut = item.split()
        for part in (cut, cut[: -(len(cut) // 10) or None], cut[len(cut) // 2:]):
            texts.append(" ".join([*words(draw, draw.randrange(3000)), *part, *words(draw, draw.randrange(500))]).title())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    expected = set()
    for item_id, item in enumerate(items):
        wanted = shingles(item, 5)
        size = min(5, len((item or "").split()))
        for doc_id, text in enumerate(texts):
            if wanted and 100 * len(wanted & shingles(text, size)) >= 80 * len(wanted) and len((text or "").split()) >= size:
                expected.add((doc_id, item_id))
    assert found == expected
    kept = decontamination.drop_leaked(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_windows_line_ends(spark):
    notice = "All rights reserved by the made-up press."
    texts = [f"Own line {i}.\r\n\r\n\t{notice}{end}" for i, end in enumerate(["\r", ""] * 6)]
    docs = documents(spark, texts, source=[f"site{i}" for i in range(12)])
    cut = {r.doc_id: r.text for r in line_dedup.drop_widespread_lines(docs).collect()}
    assert cut == {i: f"Own line {i}.\r\n\r" for i in range(12)}


def test_many_short_items_are_searched_in_blocks(spark, monkeypatch):
    docs = documents(spark, [(i, f"one text about k{i} k{i + 1} and more") for i in range(30)])
    benchmark = spark.createDataFrame([(i, f"k{i} k{i + 1}") for i in range(30)], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 8 * decontamination.ITEM_BYTES)
    assert len(list(decontamination._blocks(benchmark))) > 3
    found = decontamination.find_leaks(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(found) == [(i, i) for i in range(30)]
