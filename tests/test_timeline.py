"""Ticket timeline: golden case, chunk-size invariance, laws and text histories."""

import random

from pyspark.sql import functions as F

from tablewright.operators.timeline import time_in_state
from tablewright.plans.tickets import (CHANGES_SCHEMA, TIMELINE_COLUMNS, compact_histories,
                                       histories, timeline_of)

# Golden input: two tickets, a re-export, simultaneous changes, a field to ignore.
GOLDEN = [
    (1, 1, 0, "Status", "new"),
    (2, 1, 1800, "GNAME2", "A"),
    (3, 1, 3600, "Other", "x"),
    (4, 1, 7200, "Status", "done"),
    (5, 1, 7200, "gname2", "B"),
    (6, 2, 0, "gname2", "C"),
    (7, 2, 3600, "Status", "new"),
    (7, 2, 3600, "Status", "new"),
    (8, 2, 3600, "Status ", "ignored: trailing space"),
]


def changes(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], CHANGES_SCHEMA)


def test_golden_timeline(spark):
    tl = timeline_of(changes(spark, GOLDEN))
    got = sorted((r.objectid, int(r.restime.timestamp()), r.hours, r.status, r.group_name, r.assigned)
                 for r in tl.collect())
    assert got == [(1, 0, 0.5, "new", None, 0), (1, 1800, 1.5, "new", "A", 1),
                   (1, 7200, None, "done", "B", 1), (2, 0, 1.0, None, "C", 1),
                   (2, 3600, None, "new", "C", 0)]
    assert tl.columns == TIMELINE_COLUMNS


def test_blank_start(spark):
    tl = timeline_of(changes(spark, GOLDEN), initial="")
    first = {r.objectid: (r.status, r.group_name) for r in tl.collect() if r.restime.timestamp() == 0}
    assert first == {1: ("new", ""), 2: ("", "C")}


def test_highest_change_id_wins_within_a_second(spark):
    rows = [(10, 5, 100, "Status", "b"), (11, 5, 100, "status", "a"), (12, 5, 100, "STATUS", None)]
    tl = timeline_of(changes(spark, rows)).collect()
    assert [(r.status, r.assigned) for r in tl] == [("a", 0)]


def test_mean_time_counts_distinct_tickets(spark):
    tl = timeline_of(changes(spark, GOLDEN), keep_seconds=True)
    got = {r.status: (r.tickets, r.mean_hours) for r in time_in_state(tl, "status").collect()}
    assert got == {"new": (2, 1.0), "done": (1, 0.0), None: (1, 1.0)}


def random_log(n_tickets=6, n_rows=400, seed=7):
    rnd = random.Random(seed)
    rows, cid = [], 0
    for _ in range(n_rows):
        cid += 1
        ticket = 1 if rnd.random() < 0.4 else rnd.randint(2, n_tickets)  # one hot ticket
        t = rnd.randint(0, 30 * 86400)
        field = rnd.choice(["Status", "STATUS", "gname2", "GName2", "Comment", "Status "])
        value = rnd.choice(["a", "b", "c", None])
        rows.append((cid, ticket, t, field, value))
        if rnd.random() < 0.1:
            rows.append((cid, ticket, t, field, value))  # re-export of the same change
    return rows


def test_chunking_changes_nothing(spark):
    """Cutting hot tickets into chunks of any size gives the timeline of no cutting."""
    log = changes(spark, random_log())
    whole = timeline_of(log, chunk_rows=10 ** 9).collect()
    for size in (1, 7, 40):
        assert sorted(timeline_of(log, chunk_rows=size).collect()) == sorted(whole)


def test_hours_sum_to_span(spark):
    tl = timeline_of(changes(spark, random_log(seed=11)), chunk_rows=3)
    per = tl.groupBy("objectid").agg(
        F.sum("hours").alias("h"),
        ((F.max(F.unix_seconds("restime")) - F.min(F.unix_seconds("restime"))) / 3600.0).alias("span"))
    for r in per.collect():
        assert abs((r.h or 0.0) - r.span) < 1e-9


def brute_history(rows, line):
    by = {}
    for r in rows:
        by.setdefault(r.objectid, []).append(r)
    out = {}
    for k, rs in by.items():
        lines = [line(r) for r in sorted(rs, key=lambda r: r.restime)]
        lines = [x for x in lines if x is not None]
        out[k] = lines
    return out


def test_history_matches_brute_force(spark):
    log = changes(spark, random_log(seed=3))
    internal = timeline_of(log, keep_seconds=True, chunk_rows=5)
    rows = internal.collect()
    codes = {"a": "ИС", "b": "ИС", "c": "ИС", None: "ИС"}
    expected = brute_history(rows, lambda r: r.restime.strftime("%Y-%m-%d %H:%M") + "  " + codes[r.status]
                             + (("  " + r.group_name) if r.group_name is not None else ""))
    got = {r.objectid: r.history for r in histories(internal).collect()}
    assert got == {k: "\n".join(v) for k, v in expected.items()}


def test_compact_history_null_without_groups(spark):
    rows = [(1, 1, 0, "Status", "Зарегистрирован"), (2, 1, 60, "gname2", "G1"),
            (3, 1, 120, "Status", "x"), (4, 2, 0, "Status", "x")]
    internal = timeline_of(changes(spark, rows), keep_seconds=True)
    got = {r.objectid: r.history for r in compact_histories(internal).collect()}
    assert got == {1: "1970 ЗР G1\r\n1970 ПР G1", 2: None}


def test_a_burst_is_cut_by_rows(spark):
    """99 % of a ticket's changes in one hour still give chunks of about the wanted size."""
    from tablewright.operators.timeline import with_time_chunks
    quiet = spark.range(100).select(F.lit(1).alias("k"), (F.col("id") * 86400).alias("t"))
    burst = spark.range(9900).select(F.lit(1).alias("k"), (F.col("id") % 3600 + 500 * 86400).alias("t"))
    cut = with_time_chunks(quiet.union(burst), "k", "t", 1000)
    chunks = cut.groupBy("_chunk").agg(F.count("t").alias("n"), F.min("t").alias("a"), F.max("t").alias("b"))
    chunks = chunks.orderBy("_chunk").collect()
    assert len(chunks) == 10 and max(c.n for c in chunks) <= 1003
    assert all(x.b < y.a for x, y in zip(chunks, chunks[1:]))
