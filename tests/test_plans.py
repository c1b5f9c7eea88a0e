"""Plan shape: no whole-table single-partition windows, no Python in the hot paths,
filters and projections reaching the scan."""

from tablewright.plans import employees, listings, tickets, weather


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_has_no_single_partition_and_no_python(spark, small_dir):
    plan = plan_of(tickets.timeline_of(tickets.read_changes(spark, small_dir)))
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_timeline_scan_reads_only_needed_columns(spark, small_dir):
    df = tickets.timeline_of(tickets.read_changes(spark, small_dir))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_payload_bodies_are_parsed_once(spark):
    # A made-up payload.
    body = '{"name": "Town", "timezone": 0, "main": {"temp": 280.5}}'
    payloads = spark.createDataFrame([(1, "feed_a", "town", None, 200, body, None)], weather.PAYLOAD_SCHEMA)
    for df in (weather.readings(payloads), weather.rejects(payloads), weather.timed_readings(payloads)):
        assert plan_of(df).count("parseJson") == 1


def test_staged_rows_are_not_shuffled_by_batch(spark, scratch, monkeypatch):
    find, found = employees.new_rows, []
    monkeypatch.setattr(employees, "new_rows", lambda *args: found.append(find(*args)) or found[-1])
    start = spark.createDataFrame([(1, "A", "a", "x", 1)], employees.REGISTER_SCHEMA)
    staged = spark.createDataFrame([(1, 2, "B", "b", "x", 1, None)], employees.STAGED_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        employees.merge_batches(spark, start, staged, scratch)
        assert "hashpartitioning(batch_no" not in plan_of(found[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
