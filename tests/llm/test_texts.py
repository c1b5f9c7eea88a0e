"""Language, toxicity, token counts, page text, fingerprints, mixing and the corpus pipeline."""

import bisect
import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import fingerprints, html_text, language_id, mixing, token_counts, toxicity
from tests.llm.helpers import documents


def test_languages_of_held_out_documents(spark, mid_dir):
    found = language_id.document_languages(spark, mid_dir)
    truth = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    texts = ["the cat and the dog", "der Hund und die Katze", None, "", "12 345 !?", "the the dog " * 3000]
    docs = documents(spark, texts, lang=["en", "de", "en", None, None, None]).withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_profiles(docs)).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [0, 1, 5]


def test_texts_in_languages_without_a_profile_go(spark, mid_dir):
    known = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "text", "lang").where("text rlike '[a-z]'")
    others = ["Это предложение написано по-русски", "日本語の文章はここにあります",
              "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."]
    english = "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience."
    new = spark.createDataFrame([(-i, text, None) for i, text in enumerate([english, *others], 1)], "doc_id long, text string, lang string")
    kept = language_id.keep_identified(known.union(new))
    assert [(r.doc_id, r.lang) for r in kept.where("doc_id < 0").collect()] == [(-1, "en")]
    assert kept.count() == known.count() + 1


def test_profiles_count_every_labelled_text(spark, monkeypatch):
    # Invented words; frequencies lie so close together that leaving out any texts changes the order.
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh") for _ in range(12)) for _ in range(9000)]
    counts = Counter(gram for text in texts for size in (1, 2, 3) for gram in (
        f" {text} "[i:i + size] for i in range(15 - size)) if gram != " ")
    monkeypatch.setattr(language_id, "HELD_GRAMS", 10_000)
    profiles = language_id.learn_profiles(documents(spark, texts, lang=["xx"] * len(texts)))
    place = dict(zip(profiles.grams.tolist(), profiles.ranks[:, 0].tolist()))

    def code(gram):
        return sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))

    best = sorted(counts, key=lambda gram: (-counts[gram], code(gram)))[:language_id.PROFILE_SIZE]
    assert place == {code(gram): i for i, gram in enumerate(best)}


def test_toxicity_of_held_out_documents(spark):
    # Invented texts: nonsense words, and made-up insults that mark the toxic ones.
    draw = random.Random(3)
    insults = ["blorgface", "snarfwit", "grumblehead"]
    texts, toxic = [], []
    for i in range(1500):
        own = [f"{draw.choice('bcdfglmnprst')}{draw.choice('aeiou')}{draw.choice(['rin', 'tal', 'mos', 'ven'])}" for _ in range(60)]
        toxic.append(int(i % 8 == 0))
        own[5:5] = draw.sample(insults, 2) * toxic[-1]
        texts.append(" ".join(own))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(0, 1000) if i % 3] + [(1, None), (8, 1)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs.withColumn("toxic", F.lit(0)), toxicity.learn(docs, labels)).orderBy("doc_id").collect()]
    assert all((scores[i] >= 0.5) == bool(toxic[i]) for i in range(1000, 1500))
    assert 0 <= scores[1500] == scores[1501] < 0.5
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels.limit(0))).collect()} == {0.0}


def greedy(pieces, word):
    """Longest piece first, from the left."""
    symbols, count, at = list(word.encode()), 0, 0
    symbols[-1] += token_counts.LAST
    while at < len(symbols):
        ends = [end for end in range(len(symbols), at, -1) if tuple(symbols[at:end]) in pieces]
        if not ends:
            return 1
        at, count = ends[0], count + 1
    return count


def test_piece_counts_equal_greedy_search():
    draw = random.Random(8)
    for letters in (3, 5):
        alphabet = "abcde"[:letters]
        chosen = {tuple(draw.choice(alphabet).encode()[0] for _ in range(draw.randrange(1, 6))) for _ in range(30)}
        pieces = chosen | {(*p[:-1], p[-1] + token_counts.LAST) for p in list(chosen)[::2]}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(2000):
            word = "".join(draw.choice(alphabet) for _ in range(draw.randrange(1, 14)))
            assert counter[word] == greedy(pieces, word), word


def test_token_counts_of_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, [None, "", " \n", "hello", "Hello world!", "日本 42"]).withColumn("n_tokens", F.lit("x"))
    rows = token_counts.count_tokens(docs, path).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 1, 3, 3] and [r.n_tokens for r in rows[:5]] == [0, 0, 0, 1, 3]
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


# Invented pages.
MARKED = """<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A  title</h1></header><p>First &amp; <b>bold</b>
 text.<p>Second<br>line<div class="ad">Buy now</div><ul><li>One<li>Two</ul><section id="comments"><p>I disagree</p></section></article>
<aside>Related</aside><footer>&copy; Site</footer><script>var a = "</p>";</script></body></html>"""
PLAIN = """<body><div id="menu"><a href="a">News</a><a href="b">Sport</a></div><div><a href=x>Home</a></div><div class="sidebar"><p>Weather</p></div>
<div class="search"><form>Find</form></div><div><h2>Heading here</h2><p>A long first paragraph with many words in it, as articles have.</p>
<p>Short.</p><div class="share">Tell friends</div><p>The last paragraph of the article, again with several words.</p></div>
<div class="newsletter">Sign up</div><div class="related">More</div><div class="footer">Imprint</div><div>Stray</div></body>"""


@pytest.mark.parametrize("page, text", [
    (MARKED, "A title\n\nFirst & bold text.\n\nSecond line\n\nOne\n\nTwo"),
    (PLAIN, "Heading here\n\nA long first paragraph with many words in it, as articles have.\n\nShort.\n\n"
            "The last paragraph of the article, again with several words."),
    (None, ""), ("", ""), ("<p>just a paragraph", "just a paragraph"), ("<nav>only a menu</nav>", ""), ("no markup < at all", "no markup < at all")])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Text</article>', "Title\n\nText"),
    ('<article><div class="post-header"><h1>Title</h1></div><div class="header">By me</div><p>Text</article>', "Title\n\nBy me\n\nText"),
    ('<article><p>Text<h2 id="related-work">Related</h2><h2 class="search">Search</h2><p>More</article>', "Text\n\nRelated\n\nSearch\n\nMore"),
    ('<div class="content with-sidebar"><h1>Title</h1><p>Text</div>', "Title\n\nText"),
    ('<main><div class="sidebar"><div id="widget"><h1>Title</h1><article class="notice"><p>Text</article></div></div></main>', "Title\n\nText"),
    ('<article><p>Text<div class="share-buttons">Tell</div><div id="ad-1">Buy</div><p>More</article>', "Text\n\nMore"),
    ('<main><article><p>Text</article><ol class="comment-list"><li><article><p>I disagree</article></ol></main>', "Text"),
    ('<div><p>Text</div><div class="site-footer">Imprint</div><div class="cookie-notice">We use cookies</div>', "Text")])
def test_names_of_furniture_count_as_a_whole(page, text):
    assert html_text.main_text(page) == text


LINKS = "<ul><li><a href=a>See</a><li><a href=b>this</a><li><a href=c>too</a></ul>"
ADVERTS = '<div class="ad">Buy</div><div class="share">Tell</div><div class="ad">Buy</div>'


@pytest.mark.parametrize("between", [LINKS, ADVERTS])
@pytest.mark.parametrize("page", [
    "<body><div><h1>Title</h1><p>First part{0}<p>Last</div>{0}<div>Imprint</div></body>",
    "<body><div><div>Title</div>{0}<div>First part</div>{0}<div>Last</div></div>{0}<div>Imprint</div></body>",
    "<body><div><section><h2>Title</h2><p>First part</section>{0}<section><p>Last</section></div>{0}<div><p>Imprint</div></body>",
    "<article><h1>Title</h1><p>First part</article><p>a<p>b<p>c<p>d{0}<article><p>Last</article>{0}<div>Imprint</div>"])
def test_article_in_several_regions_is_whole(page, between):
    assert html_text.main_text(page.format(between)) == "Title\n\nFirst part\n\nLast"


def test_page_table_keeps_its_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", MARKED, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    rows = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.n_chars) for r in rows] == [(None, 0), (1, 50)]


def test_fingerprints_of_texts_without_spaces(spark):
    """Made-up texts of random signs: an edited last quarter leaves 0.36 of the tuples by expectation, another text none."""
    draw = random.Random(5)
    rows = []
    for i in range(30):
        own, other = ("".join(chr(draw.randrange(0x4E00, 0x6E00)) for _ in range(400)) for _ in range(2))
        rows.append((i, "x", own, own[:300] + other[:100], other))
    # The keys bear names that the columns in between could clash with.
    texts = spark.createDataFrame(rows, "part int, kmer string, text string, edited string, other string")
    found = fingerprints.fingerprints(texts, ["part", "kmer"], {"text": "a", "edited": "b", "other": "c"})
    edited, unlike = found.select(F.avg(fingerprints.likeness(F.col("a"), F.col("b"))),
                                  F.max(fingerprints.likeness(F.col("a"), F.col("c")))).first()
    assert 0.3 < edited < 0.42 and unlike < 0.05


def test_blocks_of_ids(spark):
    for cuts in ([], [4], [-3, 0, 1, 5, 8, 13, 21, 34, 55, 89, 90]):
        found = spark.range(-5, 100).select("id", fingerprints._cuts_up_to(F.col("id"), cuts)).collect()
        assert all(block == bisect.bisect_right(cuts, at) for at, block in found)


def test_fingerprints_of_edited_copies(spark, tmp_path):
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(n)) for n in (400, 90, 90, 30, 5000)]
    texts += [None, "", "one", texts[0], "éa " * 50]
    ids = [None, 7, 3, 12, 900, -5, 14, 15, 16, 17]
    rows = list(zip(ids, texts))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(rows, key=lambda r: -2 ** 70 if r[0] is None else r[0])
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
        assert 0 <= found[i].near_next <= 1 and (found[i].near_edited == 1 or text != edited)
    assert found[None].fingerprint == found[16].fingerprint != found[7].fingerprint
    assert found[900].near_edited > 0.2 > found[900].near_next and found[-5].fingerprint == ""


def test_order_of_passages_counts(spark):
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join(words), " ".join(words[500:] + words[:500]), " ".join(words[:-100] + ["x"] * 100)]
    rows = spark.createDataFrame([(1, *texts)], "id int, a string, moved string, cut string")
    near = fingerprints.fingerprints(rows, ["id"], {"a": "fa", "moved": "fm", "cut": "fc"}).select(
        fingerprints.likeness(F.col("fa"), F.col("fm")).alias("moved"), fingerprints.likeness(F.col("fa"), F.col("fc")).alias("cut")).first()
    assert near.moved < near.cut


@pytest.mark.parametrize("n", [30, 50, 100])
def test_order_of_passages_counts_in_short_texts(spark, n):
    half = n // 2
    texts = [[f"w{i}_{j}" for j in range(n)] for i in range(100)]
    rows = spark.createDataFrame([(i, " ".join(t), " ".join(t[half:] + t[:half])) for i, t in enumerate(texts)], "id int, a string, moved string")
    found = fingerprints.fingerprints(rows, ["id"], {"a": "fa", "moved": "fm"})
    near, tuples = found.select(F.avg(fingerprints.likeness(F.col("fa"), F.col("fm"))), F.min(F.size("fa"))).first()
    # Half of all pairs of k-mers change their order, and a few k-mers are new.
    assert near < 0.55 and tuples == fingerprints.TUPLES


def test_mixture_reaches_target_weights(spark):
    docs = documents(spark, ["some text here"] * 6000, source=["big"] * 4000 + ["small"] * 1000 + [None] * 1000)
    rows = mixing.mix_sources(docs.withColumn("copy", F.lit("x")), {"big": 1, "small": 2}, seed=3).collect()
    share = sum(r.source == "small" for r in rows) / len(rows)
    assert abs(share - 2 / 3) < 0.03 and abs(len(rows) - 6000) < 400 and {r.source for r in rows} == {"big", "small"}
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    again = mixing.mix_sources(docs, {"big": 1, "small": 2}, seed=3).collect()
    assert sorted((r.doc_id, r.copy) for r in again) == sorted((r.doc_id, r.copy) for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 7.5, 900.0])
def test_poisson_steps(mean):
    steps = mixing.poisson_steps(mean)
    assert abs(steps[-1] - 1) < 1e-9 and abs(sum(1 - s for s in steps) - mean) < 1e-6 * (1 + mean)


def test_pipeline_over_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    mixture = corpus_pipeline.run(spark, odd_dir)
    assert mixture.columns == [*docs.columns, "copy"] and mixture.count() > 500
    assert mixture.where("text is null or lang is null").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_risk_on_clean_text_equals_its_definition():
    # Three of ten texts are toxic; all ten are the unlabelled sample, two toxic ones are confirmed.
    loss = np.array([5.0, 4.0, 6.0] + [1.0, 2.0] * 3 + [3.0])
    confirmed = np.array([0.5, 0.5] + [0.0] * 8)
    risk = toxicity.clean_risk(loss, np.full(10, 0.1), confirmed, 0.3)
    assert abs(risk - (sum(loss) / 10 - 0.3 * (5.0 + 4.0) / 2)) < 1e-12


def test_sources_without_text_are_not_multiplied(spark):
    docs = documents(spark, ["long text " * 10_000] * 4 + ["", None], source=["a", "a", "b", "b", "c", "c"])
    mixed = [r.source for r in mixing.mix_sources(docs).collect()]
    assert mixed.count("c") <= 12
    assert {r.source for r in mixing.mix_sources(docs, {"a": 1.0}).collect()} <= {"a"}


BODY = "<h1>Title here</h1><p>First paragraph of the made-up article, long enough.</p><p>Second paragraph of it.</p>"
BODY_TEXT = "Title here\n\nFirst paragraph of the made-up article, long enough.\n\nSecond paragraph of it."


@pytest.mark.parametrize("page,text", [
    (f"<body><form action=x><nav>Menu</nav><article>{BODY}</article></form></body>", BODY_TEXT),
    (f"<body><form action=x><nav>Menu</nav><div>{BODY}</div><input></form></body>", BODY_TEXT),
    (f'<article data-title="The hidden cost">{BODY}</article>', BODY_TEXT),
    (f'<div title="A hidden gem" class="relative hidden md:block">{BODY}</div>', BODY_TEXT),
    (f"<div>{BODY}</div><div hidden>secret</div><div style='display: none'>secret</div>", BODY_TEXT),
    ("<div>" + BODY.replace("Title here", "<a href=x>Title here</a>") + "</div>", BODY_TEXT),
    (f"<div>{BODY}<p><a href=x>All link.</a></p></div>", BODY_TEXT + "\n\nAll link."),
    (f"<div><p><a title=it's href=x>A link</a> and text.</p>{BODY}</div>", "A link and text.\n\n" + BODY_TEXT),
    (f'<div><img alt="5" screen">{BODY}</div>', BODY_TEXT),
    (f'<div class="social">{BODY}</div>', BODY_TEXT),
    (f'<div class="widget"><div>{BODY}</div></div>', BODY_TEXT),
    (f"<div>{BODY}</div><form><h3>Newsletter</h3><p>Subscribe to our letters.</p><input></form>", BODY_TEXT),
    ('<div class="cookie">We use cookies.</div>', ""),
    (f"<div>{BODY}</div><a href='broken", BODY_TEXT),
])
def test_articles_on_common_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<a x=\"", "<a x='>", "<", "<!-", "<div>", "<p a=b", "</"])
def test_broken_pages_take_linear_time(piece):
    began = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 5
