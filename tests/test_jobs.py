"""Every job with reference SQL equals DuckDB running that SQL over the same tables."""

import statistics

import pytest
from pyspark.sql import functions as F

from tablewright.plans import (catalog, employees, listings,
                               tickets, weather)

from tablewright.operators.clean import select_kind
from tests.oracle import assert_same


def test_catalog_load_with_pinned_time(spark, small_dir):
    at = "2024-05-01 12:00:00"
    first = catalog.load_catalog(spark, small_dir, at=at)
    assert_same(first, small_dir, catalog.load_catalog_sql(at))
    again = catalog.load_catalog(spark, small_dir, at=at)
    assert_same(again, small_dir, catalog.load_catalog_sql(at))


def test_lifecycle_rerun_replaces(spark, small_dir):
    once = tickets.ticket_lifecycle(spark, small_dir)
    assert_same(once, small_dir, tickets.MEAN_TIME_PER_STATE_SQL)
    twice = tickets.ticket_lifecycle(spark, small_dir)
    assert_same(twice, small_dir, tickets.MEAN_TIME_PER_STATE_SQL)


def test_incremental_load_rerun_adds_nothing(spark, small_dir):
    first = sorted(employees.incremental_load(spark, small_dir).collect())
    second = sorted(employees.incremental_load(spark, small_dir).collect())
    assert first == second


def test_weather_log_rerun_adds_nothing(spark, small_dir, scratch):
    first = weather.weather_log(spark, small_dir, scratch + "/log").count()
    assert weather.weather_log(spark, small_dir, scratch + "/log").count() == first


def test_weather_follows_a_replaced_table(spark, small_dir, scratch):
    rows = weather.read_payloads(spark, small_dir)
    for part in (F.col("payload_id") % 2 == 0, F.col("payload_id") % 2 == 1):
        rows.where(part).write.mode("overwrite").parquet(scratch + "/weather_payloads.parquet")
        here = weather.read_payloads(spark, scratch)
        assert weather.weather_log(spark, scratch).count() == weather.readings(here).count()
        assert weather.weather_two_providers(spark, scratch).count() == weather.two_providers(here).count()


def test_approx_distinct_within_tolerance(spark, mid_dir):
    exact = {r.status: r.tickets for r in tickets.mean_time_per_state(spark, mid_dir).collect()}
    approx = {r.status: r.tickets_est for r in tickets.approx_tickets_per_status(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_describe_within_rank_error(spark, mid_dir):
    from tablewright.operators.clean import nan_to_null
    from tablewright.operators.quantiles import exact_quantiles
    raw = listings.listings(spark, mid_dir)
    cols = select_kind(raw).drop("id").columns
    exact = {r.col_name: r for r in listings.listing_describe(spark, mid_dir).collect()}
    approx = {r.col_name: r for r in listings.listing_describe_approx(spark, mid_dir).collect()}
    assert set(exact) == set(approx) == set(cols)
    long = nan_to_null(raw.select(*[raw[c].cast("double").alias(c) for c in cols])).unpivot(
        [], cols, "col_name", "v")
    qs = [0.24, 0.26, 0.49, 0.51, 0.74, 0.76]
    bounds = {r.col_name: r for r in exact_quantiles(long, "col_name", "v", qs).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        if not e.n:
            continue
        assert abs(a.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
        b = bounds[name]
        for got, lo, hi in ((a.p25, b.q0, b.q1), (a.p50, b.q2, b.q3), (a.p75, b.q4, b.q5)):
            assert lo - 1e-9 <= got <= hi + 1e-9, (name, got, lo, hi)


def test_missing_indicators_agree_with_missing_cells(spark, small_dir):
    wide = listings.listing_missing_indicators(spark, small_dir)
    flags = [c for c in wide.columns if c.endswith("_ismissing")]
    cells = {(r.id, r.col_name) for r in listings.listing_missing_flags(spark, small_dir).collect()}
    assert {c for _, c in cells} == {f[: -len("_ismissing")] for f in flags}
    for r in wide.collect():
        marked = {(r.id, f[: -len("_ismissing")]) for f in flags if r[f]}
        assert marked == {cell for cell in cells if cell[0] == r.id}
        assert r.num_missing == len(marked)


def test_split_hot_tickets_match_reference(spark, small_dir):
    """With tiny chunks every busy ticket is cut; results are unchanged."""
    tl = tickets.timeline_of(tickets.read_changes(spark, small_dir), chunk_rows=7)
    assert_same(tl, small_dir, tickets.TICKET_TIMELINE_SQL)
    internal = tickets.timeline_of(tickets.read_changes(spark, small_dir), chunk_rows=7, keep_seconds=True)
    assert_same(tickets.histories(internal), small_dir, tickets.TICKET_HISTORY_SQL)
    assert_same(tickets.status_means(internal), small_dir, tickets.MEAN_TIME_PER_STATE_SQL)
    numbers = tickets.ticket_change_numbers(spark, small_dir, chunk_rows=7)
    assert_same(numbers, small_dir, tickets.TICKET_CHANGE_NUMBERS_SQL)


def test_history_grows_by_changes_only(spark, small_dir, scratch):
    """Loads in two steps, repeated and overlapping loads all give the versions of one load."""
    start, staged = employees.read_register_start(spark, small_dir), employees.read_staged(spark, small_dir)
    half = staged.select(F.median("batch_no")).first()[0]
    for part in (staged.where(F.col("batch_no") <= half), staged.where(F.col("batch_no") > half), staged):
        history = employees.extend_history(spark, start, part, scratch + "/history")
    assert_same(history, small_dir, employees.EMPLOYEE_HISTORY_SQL)
    current = history.where("to_batch is null").select(*employees.COLUMNS)
    assert_same(current, small_dir, employees.EMPLOYEE_REGISTER_REFRESH_SQL)


def test_history_of_returning_values(spark, scratch):
    """Invented records: a return to older values is a version, a repeated value is none, a broken batch counts for nothing."""
    start = spark.createDataFrame([(1, "a", "m", "d", None)], employees.REGISTER_SCHEMA)
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 1, "b"), (4, 1, "a"), (4, 1, "a"), (5, 1, "x"), (5, 1, "y"), (6, 2, "n")]
    staged = spark.createDataFrame([(b, k, name, "m", "d", None, None) for b, k, name in rows], employees.STAGED_SCHEMA)
    for _ in range(2):
        history = employees.extend_history(spark, start, staged, scratch + "/history")
        found = sorted((r.serial_number, r.version, r.company_name, r.from_batch, r.to_batch) for r in history.collect())
        assert found == [(1, 1, "a", None, 2), (1, 2, "b", 2, 4), (1, 3, "a", 4, None), (2, 1, "n", 6, None)]


def test_price_estimates_come_from_other_listings(spark, mid_dir):
    cleaned = listings.clean(listings.listings(spark, mid_dir)).select("id", "price_doc", "sub_area", "full_sq").checkpoint()
    found = {r.id: r for r in listings.price_estimates(cleaned).collect()}
    area = {r.id: r.full_sq for r in cleaned.where("full_sq > 0 and not isnan(full_sq) and price_doc > 0").collect()}
    assert len(found) == cleaned.count() and all(r.estimated_price > 0 for r in found.values())

    plain = statistics.median(found[i].price_doc / size for i, size in area.items())
    error = statistics.median(abs(found[i].estimated_price / found[i].price_doc - 1) for i in area)
    assert error < 1.1 * statistics.median(abs(plain * size / found[i].price_doc - 1) for i, size in area.items())

    one = next(iter(area))
    changed = cleaned.withColumn("price_doc", F.when(F.col("id") == one, F.lit(1)).otherwise(F.col("price_doc")))
    again = {r.id: r.estimated_price for r in listings.price_estimates(changed).collect()}
    assert again[one] == found[one].estimated_price and again != {i: r.estimated_price for i, r in found.items()}
    assert listings.price_estimates(cleaned.limit(1)).first().estimated_price == 0
    assert listings.price_estimates(cleaned.limit(0)).count() == 0
