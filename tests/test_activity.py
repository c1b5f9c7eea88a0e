"""Ticket activity jobs against reference SQL, with busy tickets cut into chunks too."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.overlaps import with_overlaps
from tablewright.operators.reach import reachable
from tablewright.plans import activity, tickets
from tests.oracle import assert_same, duckdb_rows

JOBS = ["ticket_change_bursts", "group_stay_overlaps", "status_reach", "ticket_resolution_times"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_equals_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(getattr(activity, name)(spark, folder), folder, getattr(activity, name.upper() + "_SQL"))


@pytest.mark.parametrize("chunk_rows", [20, 1_000_000])
def test_bursts_and_alerts_of_cut_tickets(spark, odd_dir, chunk_rows):
    assert_same(activity.ticket_change_bursts(spark, odd_dir, chunk_rows), odd_dir, activity.TICKET_CHANGE_BURSTS_SQL)
    spells = activity.quiet_spells(tickets.read_changes(spark, odd_dir), chunk_rows=chunk_rows)
    assert_same(activity.idle_alerts(spells), odd_dir, activity.IDLE_ALERTS_SQL)


def test_estimates_from_stored_days(spark, mid_dir, scratch):
    stored = activity.store_daily_tickets(tickets.read_changes(spark, mid_dir), scratch + "/days")
    _, exact = duckdb_rows(mid_dir, """
        WITH c AS (SELECT DISTINCT restime // 86400 AS d, objectid FROM ticket_changes),
        days AS (SELECT unnest(range(min(d), max(d) + 1)) AS day FROM c), spans AS (SELECT unnest([1, 7, 30]) AS n)
        SELECT DATE '1970-01-01' + CAST(day AS INTEGER), n, count(DISTINCT objectid)
        FROM days CROSS JOIN spans LEFT JOIN c ON d <= day AND d > day - n GROUP BY day, n""")
    found = {(r.day, r.span_days): r.tickets_est for r in activity.active_tickets(stored).collect()}
    assert len(found) == len(exact)
    assert all(abs(found[day, n] - count) <= 0.05 * count for day, n, count in exact)


def test_chains_with_cycles_and_nulls(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", None), (None, "d"), ("a", "b")], "x string, y string")
    found = {(r.x, r.y): r.steps for r in reachable(links, "x", "y").collect()}
    assert found[("a", "a")] == 3 and found[("a", "d")] == 4 and found[(None, "d")] == 1
    assert ("d", "a") not in found and len(found) == 3 * 5 + 1
    assert reachable(links.where(F.lit(False)), "x", "y").count() == 0


@pytest.mark.parametrize("chunk_rows", [40, 1_000_000])
def test_overlaps_of_a_busy_group(spark, chunk_rows):
    # Made-up stays: tickets come back to a group, some stays are equal and some have no length.
    draw, rows = random.Random(7), []
    for group, tickets_in_group in (("busy", 60), ("calm", 3)):
        for ticket in range(tickets_in_group):
            times = sorted(draw.sample(range(80), 2 * draw.randint(1, 4)))
            rows += [(group, ticket, a, b) for a, b in zip(times[::2], times[1::2])] + [(group, ticket, 90, 90)]
    found = with_overlaps(spark.createDataFrame(rows, "g string, o long, a long, b long"), "g", "o", "a", "b", chunk_rows)

    def expected(g, o, a, b):
        met = [(p, min(b, d) - max(a, c)) for h, p, c, d in rows if h == g and p != o and min(b, d) > max(a, c)]
        return len({p for p, _ in met}), max((length for _, length in met), default=0)

    assert sorted(map(tuple, found.collect())) == sorted((*row, *expected(*row)) for row in rows)


def test_work_follows_the_stays_and_not_their_overlaps(spark):
    # 100,000 made-up stays of one group, each of which overlaps almost all others.
    stays = spark.range(100_000).selectExpr("'g' AS g", "id AS o", "id AS a", "id + 90000 AS b")
    found = with_overlaps(stays, "g", "o", "a", "b").agg(F.sum("others"), F.min("longest"), F.max("longest")).first()
    assert tuple(found) == (2 * sum(min(99_999 - i, 89_999) for i in range(100_000)), 89_999, 89_999)
