"""Laws: idempotence, invariance under repartitioning, JSON round trip, loan schedule totals."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tablewright.plans.tickets import CHANGES_SCHEMA, timeline_of
from tablewright.sources.files import read_payloads

from tests.test_timeline import random_log


def test_dedup_is_idempotent(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "borrowers.parquet"))
    once = raw.distinct()
    assert sorted(once.distinct().collect(), key=str) == sorted(once.collect(), key=str)


def test_repartitioning_changes_no_result(spark):
    log = spark.createDataFrame([(*r, None) for r in random_log(seed=21)], CHANGES_SCHEMA)
    base = sorted(timeline_of(log).collect())
    for n in (1, 3, 11):
        assert sorted(timeline_of(log.repartition(n)).collect()) == base


def test_json_payload_round_trip(spark, scratch):
    # Made-up payload documents for the test, one with a nested object and one with nulls.
    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("timezone", T.IntegerType()),
                           T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())]))])
    rows = [("Омск", 21600, (260.5,)), ("X", None, None), (None, -12600, (288.15,))]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "json")
    df.write.json(path)
    back = read_payloads(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def money(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def annuity_schedule(principal=Decimal("9400000"), rate=Decimal("0.106"), months=360,
                     start=dt.date(2024, 10, 16), monthly_total=Decimal("250000")):
    """A repayment schedule with a prepayment after every instalment (made up for the test):
    annuity payment on the remaining term, day-count interest, then a top-up to the
    monthly total on an unnumbered row."""
    r = rate / 12
    balance, rows, pos, prev = principal, [], 0, start
    k = 1
    while balance > 0 and k <= months:
        year, month = divmod(start.month - 1 + k, 12)
        day = dt.date(start.year + year, month + 1, start.day)
        payment = money(balance * r / (1 - (1 + r) ** -(months + 1 - k)))
        days = [prev + dt.timedelta(d) for d in range(1, (day - prev).days + 1)]
        interest = money(sum(balance * rate / (366 if d.year % 4 == 0 else 365) for d in days))
        principal_paid = min(payment - interest, balance)
        payment = principal_paid + interest
        balance -= principal_paid
        pos += 1
        rows.append((1, "p_250000", pos, k, day.strftime("%d.%m.%Y"), payment, principal_paid, interest, balance))
        extra = min(balance, monthly_total - payment)
        if extra > 0:
            balance -= extra
            pos += 1
            rows.append((1, "p_250000", pos, None, day.strftime("%d.%m.%Y"), extra, extra, Decimal("0.00"), balance))
        prev, k = day, k + 1
    return rows
