"""Stream jobs end equal to the batch results, also across a stop and a restart."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.plans.employees import REGISTER_SCHEMA, STAGED_SCHEMA, merge_batches
from tablewright.plans.tickets import CHANGES_SCHEMA, timeline_of
from tablewright.streaming.employees import run_register_stream
from tablewright.streaming.tickets import run_timeline_stream

from tests.test_timeline import random_log


def land(folder, name, table, order):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


def arrow_changes(rows):
    cols = list(zip(*rows)) if rows else [[]] * 5
    return pa.table({"change_id": pa.array(cols[0], pa.int64()), "objectid": pa.array(cols[1], pa.int64()),
                     "restime": pa.array(cols[2], pa.int64()), "fieldname": pa.array(cols[3], pa.string()),
                     "fieldvalue": pa.array(cols[4], pa.string()),
                     "loaded_at": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC"))})


def test_timeline_stream_with_late_rows_and_restart(spark, scratch):
    rows = random_log(seed=5)
    # Arrival order differs from time order, so later files carry late rows.
    parts = [rows[i::3] for i in range(3)]
    src, base = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(src, "a.parquet", arrow_changes(parts[0]), 1)
    land(src, "b.parquet", arrow_changes(parts[1]), 2)
    run_timeline_stream(spark, src, base)
    land(src, "c.parquet", arrow_changes(parts[2] + parts[0][:5]), 3)  # with repeated exports
    streamed = run_timeline_stream(spark, src, base)
    batch = timeline_of(spark.createDataFrame([(*r, None) for r in rows], CHANGES_SCHEMA))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def staged_table(rows):
    names = [f.name for f in STAGED_SCHEMA.fields]
    cols = list(zip(*rows))
    types = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(),
             pa.timestamp("us", tz="UTC")]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, cols, types)})


def test_register_stream_equals_batch_and_replay(spark, scratch):
    # Made-up employee rows for the test, with a dirty batch and repeats.
    start = spark.createDataFrame([(1, "Acme", "Ann", "old, \"quoted\"", 3)], REGISTER_SCHEMA)
    batches = [
        [(1, 1, "Acme", "Ann", "changed", 1, None), (1, 2, "Beta", "Bob", "line\nbreak", None, None),
         (1, 2, "Beta", "Bob", "line\nbreak", None, None)],
        [(2, 3, "Cora", "Cid", "x", 2, None), (2, 3, "Cora", "Cid", "y", 2, None)],  # conflicting
        [(3, 2, "Beta", "Bob", "again", 5, None), (3, 4, "Dyn", "Dan", "d", 0, None)],
    ]
    src, base = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(src, "b1.parquet", staged_table(batches[0]), 1)
    run_register_stream(spark, start, src, base)
    land(src, "b2.parquet", staged_table(batches[1]), 2)
    land(src, "b3.parquet", staged_table(batches[2]), 3)
    streamed = sorted(tuple(r) for r in run_register_stream(spark, start, src, base).collect())
    assert streamed == [(1, "Acme", "Ann", "old, \"quoted\"", 3, None),
                        (2, "Beta", "Bob", "line\nbreak", None, 1),
                        (4, "Dyn", "Dan", "d", 0, 3)]
    audit = sorted(tuple(r) for r in spark.read.parquet(f"{base}/audit")
                   .select("batch_no", "status", "rows_before", "rows_after", "rows_added").collect())
    assert audit == [(1, "loaded", 1, 2, 1), (2, "rejected", 2, 2, 0), (3, "loaded", 2, 3, 1)]
    # Replaying the last batch (as after a crash) changes nothing.
    replay = spark.createDataFrame(batches[2], STAGED_SCHEMA)
    merge_batches(spark, start, replay, base)
    again = sorted(tuple(r) for r in spark.read.parquet(f"{base}/register")
                   .select("serial_number", "company_name", "employee_markme", "description",
                           "leave", "loaded_batch").collect())
    assert again == streamed


def test_incremental_timeline_with_replays(spark, scratch):
    from tablewright.streaming.tickets import apply_changes
    rows = random_log(seed=9, n_rows=300)
    rows.sort(key=lambda r: r[2])
    # Arrivals: mostly in time order, with late rows and repeats mixed into later batches.
    batches = [rows[:100], rows[100:180] + rows[20:30], rows[180:] + rows[50:60]]
    late = [r for r in rows if r[3] == "Comment"][:3]
    batches[2] += late
    base = os.path.join(scratch, "job")
    for i, b in enumerate(batches):
        df = spark.createDataFrame([(*r, None) for r in b], CHANGES_SCHEMA)
        apply_changes(spark, df, i, base)
        if i == 1:
            apply_changes(spark, df, i, base)  # a replay of the same batch
    streamed = spark.read.parquet(os.path.join(base, "timeline")).select(
        "objectid", "restime", "hours", "status", "group_name", "assigned")
    batch = timeline_of(spark.createDataFrame([(*r, None) for r in rows], CHANGES_SCHEMA))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_incremental_timeline_without_index(spark, scratch):
    """State as left by a crash between the first timeline write and its index write."""
    import shutil
    from tablewright.streaming.tickets import apply_changes
    rows = random_log(seed=13, n_rows=200)
    first, second = rows[::2], rows[1::2]
    base = os.path.join(scratch, "job")
    apply_changes(spark, spark.createDataFrame([(*r, None) for r in first], CHANGES_SCHEMA), 0, base)
    crashed = os.path.join(scratch, "crashed")
    for part in ("log", "timeline"):
        shutil.copytree(os.path.join(base, part), os.path.join(crashed, part))
    half = len(second) // 2
    apply_changes(spark, spark.createDataFrame([(*r, None) for r in second[:half]], CHANGES_SCHEMA), 1, crashed)
    apply_changes(spark, spark.createDataFrame([(*r, None) for r in second[half:]], CHANGES_SCHEMA), 2, crashed)
    streamed = spark.read.parquet(os.path.join(crashed, "timeline")).select(
        "objectid", "restime", "hours", "status", "group_name", "assigned")
    batch = timeline_of(spark.createDataFrame([(*r, None) for r in rows], CHANGES_SCHEMA))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_changed_part_of_a_timeline_is_worked_out_once(spark, scratch, monkeypatch):
    from tablewright.streaming import tickets as stream
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    def counted(*args, **options):
        timeline = timeline_of(*args, **options)
        return timeline.mapInArrow(count, timeline.schema)

    monkeypatch.setattr(stream, "timeline_of", counted)
    # Made-up changes: each ticket gets a status every hour, three in the first arrival and two in the second.
    rows = [(10 * ticket + hour, ticket, 3600 * hour, "Status", f"s{hour}", None) for hour in range(5) for ticket in range(1, 5)]
    base = os.path.join(scratch, "job")
    stream.apply_changes(spark, spark.createDataFrame(rows[:12], CHANGES_SCHEMA), 0, base)
    first = made.value
    stream.apply_changes(spark, spark.createDataFrame(rows[12:], CHANGES_SCHEMA), 1, base)
    assert made.value - first == 8
    streamed = spark.read.parquet(os.path.join(base, "timeline")).select("objectid", "restime", "hours", "status", "group_name", "assigned")
    assert sorted(streamed.collect()) == sorted(timeline_of(spark.createDataFrame(rows, CHANGES_SCHEMA)).collect())


def test_stored_timeline_is_read_twice(spark, scratch, monkeypatch):
    """Once to find the row before the first change, once to keep the stored rows up to it."""
    from tablewright.streaming import tickets as stream
    find, read = stream.read_if_exists, spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(spark, path):
        table = find(spark, path)
        return table.mapInArrow(count, table.schema) if table is not None and path.endswith("/timeline") else table

    monkeypatch.setattr(stream, "read_if_exists", counted)
    # Made-up changes: ticket 1 gets a later one, ticket 2 one before all others, ticket 3 none and ticket 4 is new.
    first = [(1, 1, 3600, "Status", "a", None), (2, 2, 3600, "Status", None, None), (3, 3, 3600, "gname2", "g", None)]
    later = [(4, 1, 7200, "gname2", "g", None), (5, 2, 0, "Status", "b", None), (6, 4, 0, "Status", "a", None), first[2]]
    base = os.path.join(scratch, "job")
    for i, rows in enumerate((first, later)):
        stream.apply_changes(spark, spark.createDataFrame(rows, CHANGES_SCHEMA), i, base)
    assert read.value == 2 * len(first)
    streamed = spark.read.parquet(os.path.join(base, "timeline")).select("objectid", "restime", "hours", "status", "group_name", "assigned")
    batch = timeline_of(spark.createDataFrame(first + later, CHANGES_SCHEMA))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
