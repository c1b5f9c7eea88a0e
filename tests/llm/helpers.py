"""Small document tables and plain definitions to compare the operators with."""

import re
from itertools import combinations

from pyspark.sql import Row

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table; ``texts`` are its texts in order of doc_id, or (doc_id, text) pairs."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        rows.append(Row(doc_id=doc_id, text=text, lang=columns.get("lang", [None] * len(texts))[i],
                        source=columns.get("source", [f"s{i % 3}"] * len(texts))[i], n_chars=len(text or "")))
    return spark.createDataFrame(rows, DOCUMENT)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def lowest_linked(texts, size, percent):
    """For each (id, text) the smallest id reachable over links, by comparing all pairs."""
    sets = [(i, shingles(text, size)) for i, text in texts]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        x, y = sets[a][1], sets[b][1]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return [min(sets[j][0] for j in range(len(sets)) if group[j] == group[i]) for i in range(len(sets))]
