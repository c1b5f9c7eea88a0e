"""Ordered operators checked against brute force on small tables with odd rows."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from tablewright.operators.ordered import (assign_ids, number_within, table_fill_down,
                                           table_running_sums)


def test_fill_down_golden(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, "a", None, None, "b", None])],
                               "pos int, v string")
    for blocks in (1, 2, 3, 6):
        got = [r.v for r in table_fill_down(df, ["v"], ["pos"], n_blocks=blocks).orderBy("pos").collect()]
        assert got == [None, "a", "a", "a", "b", "b"]


def test_fill_down_within_key(spark):
    rows = [("f1", 1, "x"), ("f1", 2, None), ("f2", 1, None), ("f2", 2, "y"), ("f2", 3, None),
            (None, 1, "z"), (None, 2, None)]
    df = spark.createDataFrame(rows, "f string, pos int, v string")
    got = [(r.f, r.pos, r.v) for r in
           table_fill_down(df, ["v"], ["f", "pos"], by=["f"], n_blocks=3).orderBy("f", "pos").collect()]
    assert got == [(None, 1, "z"), (None, 2, "z"), ("f1", 1, "x"), ("f1", 2, "x"), ("f2", 1, None),
                   ("f2", 2, "y"), ("f2", 3, "y")]


amounts = st.lists(st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2,
                                                      allow_nan=False, allow_infinity=False)),
                   min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=amounts, blocks=st.integers(min_value=1, max_value=7))
def test_running_sums_equal_brute_force(spark, values, blocks):
    df = spark.createDataFrame([(i % 3, i, v) for i, v in enumerate(values)],
                               "k int, pos int, amount decimal(10,2)")
    got = table_running_sums(df, {"total": "amount"}, ["pos"], n_blocks=blocks).orderBy("pos").collect()
    total, expected = Decimal("0.00"), []
    for v in values:
        total += v or 0
        expected.append(total)
    assert [r.total for r in got] == expected


def test_number_within_chunks(spark):
    rows = [(1, t, t // 10) for t in range(50)] + [(2, t, 0) for t in (3, 1, 2)] + [(None, 4, 0), (None, 5, 1)]
    df = spark.createDataFrame(rows, "k int, t int, chunk int").withColumn("_k", F.struct("k"))
    got = {(r.k, r.t): r.seq for r in number_within(df, "_k", ["t"], "chunk").collect()}
    assert [got[(1, t)] for t in range(50)] == list(range(1, 51))
    assert [got[(2, t)] for t in (1, 2, 3)] == [1, 2, 3]
    assert (got[(None, 4)], got[(None, 5)]) == (1, 2)


def test_assign_ids_after_offset(spark):
    df = spark.createDataFrame([(t, t) for t in (5, 3, 9, 1)], "t int, p int")
    got = {r.t: r.id for r in assign_ids(df, ["t", "p"], start_after=10, out="id").collect()}
    assert got == {1: 11, 3: 12, 5: 13, 9: 14}
