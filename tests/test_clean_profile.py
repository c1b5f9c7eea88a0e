"""Cleaning and profiling operators on small hand-made tables with odd rows."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.clean import (dedup_by, fill_group_mean, fill_median, missing_count)
from tablewright.operators.incremental import audit, batch_status, key_violations, new_rows
from tablewright.operators.profile import (box_stats, describe, histogram, missing_percent,
                                           null_counts_long, top_groups)
from tablewright.plans.employees import REGISTER_COLUMNS, REGISTER_SCHEMA, STAGED_SCHEMA, merge_batches


def test_group_mean_fill(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", None), ("b", None), (None, 4.0),
                                (None, None)], "g string, x double")
    got = sorted(((r.g, r.x, r.filled) for r in fill_group_mean(df, "x", "g", "filled").collect()),
                 key=str)
    assert got == sorted([("a", 10.0, 10.0), ("a", 20.0, 20.0), ("a", None, 15.0), ("b", None, None),
                          (None, 4.0, 4.0), (None, None, 4.0)], key=str)


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (None,)], "v double")
    r = describe(df, ["v"]).first()
    assert (r.n, r.p25, r.p50, r.p75, r.min, r.max) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert math.isclose(r.std, 1.2909944487358056)


def test_median_fill_is_idempotent(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, 4.0), (5, 2.0), (6, 3.0)],
                               "id long, v double")
    once = fill_median(df, "v")
    twice = fill_median(once, "v")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.v for r in once.collect()}[2] == 2.5


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,)], "v double")
    rows = {r.bin: r for r in histogram(df, "v", 10).collect()}
    assert len(rows) == 10 and rows[0].n == 1 and rows[5].n == 1 and rows[9].n == 1
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = histogram(same, "v", 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 0, 0, 0] and all(r.lower == 3.0 and r.upper == 3.0 for r in rows)


def test_box_stats(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("x", v) for v in vals] + [("y", None)], "g string, v double")
    r = box_stats(df, "v", "g").collect()
    assert len(r) == 1
    r = r[0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_missing_counts_and_percent(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, "a", float("nan")), (3, "b", 2.0), (4, None, 3.0)],
                               "id long, s string, d double")
    counts = df.select("id", missing_count(df).alias("m")).orderBy("id").collect()
    assert [r.m for r in counts] == [1, 1, 0, 1]
    pct = {r.col_name: r.pct for r in missing_percent(df).collect()}
    assert pct == {"id": 0, "s": 50, "d": 25}
    nulls = {r.col_name: r.null_count for r in null_counts_long(df).collect()}
    assert nulls == {"id": 0, "s": 2, "d": 0}


def test_keep_first_per_key(spark):
    df = spark.createDataFrame([(3, "k", None, "c"), (1, "k", None, "a"), (2, None, None, "b"),
                                (4, None, None, "d")], "id long, a string, b string, payload string")
    got = sorted((r.id, r.payload) for r in dedup_by(df, ["a", "b"], "id").collect())
    assert got == [(1, "a"), (2, "b")]


def test_top_groups_order(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (1.0,), (2.0,)], "k double")
    got = [(None if r.k is None else r.k, r.n, r.rank) for r in top_groups(df, ["k"], 3).collect()]
    assert got[0] == (1.0, 2, 1)
    assert got[1][0] is None and got[1][2] == 2
    assert got[2][0] == 2.0


def test_insert_only_merge(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    staged = spark.createDataFrame([(1, 1, "z"), (1, 2, "b"), (1, 2, "b")], "b int, k long, v string")
    status = batch_status(staged, "k", "b", ["k", "v"])
    added = new_rows(target.select("k"), staged, status, "k", "b", ["k", "v"])
    assert [(r.k, r.v, r.loaded_batch) for r in added.collect()] == [(2, "b", 1)]
    rows = audit(status, added, target.select(F.count(F.lit(1))).scalar(), "b").collect()
    assert [(r.b, r.status, r.rows_before, r.rows_after, r.rows_added) for r in rows] == [(1, "loaded", 1, 2, 1)]
    # Applying the same batch to the merged target adds nothing.
    merged = target.unionByName(added.drop("loaded_batch"))
    assert new_rows(merged.select("k"), staged, status, "k", "b", ["k", "v"]).count() == 0


def test_dirty_batches(spark):
    staged = spark.createDataFrame([(1, None, "x"), (2, 5, "a"), (2, 5, "b"), (3, 6, "c"), (3, 6, "c")],
                                   "b int, k long, v string")
    bad = sorted((r.b, r.k, r.distinct_rows) for r in key_violations(staged, "k", "b", ["k", "v"]).collect())
    assert bad == [(1, None, 1), (2, 5, 2)]
    status = {r.b: r.status for r in batch_status(staged, "k", "b", ["k", "v"]).collect()}
    assert status == {1: "rejected", 2: "rejected", 3: "loaded"}


def test_copies_and_missing_values_in_staged_batches(spark, scratch):
    # Made-up rows: batch 1 has copies and a missing value, batch 2 a missing key, batch 3 a key of batch 1.
    start = spark.createDataFrame([(1, "A", "a", "old", 1)], REGISTER_SCHEMA)
    rows = [(1, 2, "B", None, "x", None, None), (1, 2, "B", None, "x", None, None), (1, 1, "A", "a", "new", 1, None),
            (2, None, "C", "c", "y", 2, None), (2, None, "C", "c", "y", 2, None), (2, 5, "C", "c", "y", 2, None),
            (3, 2, "B", "b", "x", 3, None), (3, 6, "D", "d", None, 0, None)]
    report = merge_batches(spark, start, spark.createDataFrame(rows, STAGED_SCHEMA), scratch)
    assert sorted(tuple(r) for r in report.collect()) == [(1, "loaded", 1, 2, 1), (2, "rejected", 2, 2, 0), (3, "loaded", 2, 3, 1)]
    register = spark.read.parquet(f"{scratch}/register").orderBy("serial_number")
    assert [tuple(r) for r in register.select(*REGISTER_COLUMNS).collect()] == [
        (1, "A", "a", "old", 1, None), (2, "B", None, "x", None, 1), (6, "D", "d", None, 0, 3)]
    rejects = spark.read.parquet(f"{scratch}/rejects").orderBy("serial_number")
    assert [(r.batch_no, r.serial_number) for r in rejects.collect()] == [(2, None), (2, 5)]


def test_missing_flags_sparse_and_keys(spark):
    from tablewright.operators.clean import conform, drop_sparse, flag_missing, select_kind
    from tablewright.operators.profile import check_key, key_counts
    df = spark.createDataFrame([(1, None, 1.0), (1, "a", float("nan")), (None, "b", 2.0)],
                               "id long, s string, d double")
    flagged = flag_missing(df)
    assert flagged.columns == ["id", "s", "d", "id_ismissing", "s_ismissing", "d_ismissing", "num_missing"]
    assert drop_sparse(df, 0).count() == 0 and drop_sparse(df, 1).count() == 3
    bad = {(r.id, r.reason) for r in check_key(df, ["id"]).collect()}
    assert bad == {(None, "null key"), (1, "repeated key")}
    assert check_key(df.where("id is null"), ["id"], nullable=True).count() == 0
    assert {(r.id, r.n) for r in key_counts(df, ["id"]).collect()} == {(None, 1), (1, 2)}
    assert select_kind(df).columns == ["id", "d"] and select_kind(df, "other").columns == ["s"]
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("t", T.StringType())])
    typed = conform(spark.createDataFrame([("5", "x"), ("no", "y")], "n string, t string"), schema)
    assert [tuple(r) for r in typed.collect()] == [(5, "x"), (None, "y")]


def test_column_profile(spark):
    from tablewright.operators.profile import describe, profile_columns
    rows = spark.createDataFrame(
        [(1.5, "ё" * 70, 3), (float("nan"), "", 3), (-0.0, None, None), (0.0, "ё" * 70, 4)], "d double, s string, n int")
    got = {(r.table_name, r.col_name): tuple(r)[2:]
           for r in profile_columns({"t": rows, "none": rows.limit(0)}).collect()}
    assert got[("t", "d")] == ("numeric", 1, 2, 0.0, 1.5, 0.5, None, None)
    assert got[("t", "s")] == ("text", 1, 2, None, None, None, 0, 70)
    assert got[("t", "n")] == ("numeric", 1, 2, 3.0, 4.0, 10 / 3, None, None)
    assert got[("none", "s")] == ("text", 0, 0, None, None, None, None, None) and len(got) == 6
    assert [tuple(r) for r in describe(rows.limit(0), ["d"]).collect()] == [("d", 0) + (None,) * 7]
