"""Weather readings from landed API payloads of two providers.

``weather_payloads`` holds one row per landed response: provider (``feed_a`` reports
Kelvin under ``$.main.temp`` with ``$.timezone`` and ``$.name``; ``feed_b`` reports
whole degrees Celsius under ``$.fact.temp``), the polled city, the poll time, the HTTP
status and the JSON body. Bodies are parsed once into a VARIANT, so malformed JSON,
missing keys and non-numeric temperatures are told apart without Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.dates import format_utc, offset_seconds, offset_text, utc_hour
from tablewright.functions.numbers import celsius_from_kelvin
from tablewright.functions.text import fixed_decimal_text
from tablewright.operators.ordered import assign_ids
from tablewright.operators.reshape import side_by_side
from tablewright.operators.temporal import latest_before, with_trailing
from tablewright.session import job_path, read_if_exists, table_path
from tablewright.sources.files import read_payloads as read_json_lines
from tablewright.sources.sinks import replace_table

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Temperature path per provider.
TEMPERATURE_PATHS = {"feed_a": "$.main.temp", "feed_b": "$.fact.temp"}
NUMERIC_VARIANT = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"
READING_COLUMNS = ["reading_id", "city", "temperature_c", "utc_time", "time_zone"]


SPAN_SECONDS = 30 * 86400


def reading_span(ts: str) -> Column:
    """30-day span of a timestamp, the partition key of the reading logs."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(SPAN_SECONDS)).cast("long")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payloads with the declared schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(folder, "weather_payloads"))


def _temperature(v: Column, kind: str) -> Column:
    expr = None
    for provider, path in TEMPERATURE_PATHS.items():
        value = F.try_variant_get(v, path, kind)
        expr = (F.when(F.col("provider") == provider, value) if expr is None
                else expr.when(F.col("provider") == provider, value))
    return expr


def _temperature_is_numeric(v: Column) -> Column:
    expr = None
    for provider, path in TEMPERATURE_PATHS.items():
        kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
        ok = F.coalesce(kind.rlike(NUMERIC_VARIANT), F.lit(False))
        expr = (F.when(F.col("provider") == provider, ok) if expr is None
                else expr.when(F.col("provider") == provider, ok))
    return expr.otherwise(F.lit(False))


def parsed(payloads: DataFrame) -> DataFrame:
    """Payloads with ``_v`` (the body as VARIANT, NULL when absent or malformed), the reject
    ``reason`` (NULL for a valid payload) and the extracted fields."""
    # Parsed as the only element of a list: on its own, text after the document would pass.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    # A generated column is computed once for each row; a filter on a plain one would parse the
    # body again for every field that it looks at.
    once = payloads.select("*", F.explode(F.array(listed)).alias("_listed"))
    alone = F.try_variant_get("_listed", "$[1]", "variant").isNull()
    with_v = once.withColumn("_v", F.when(alone, F.try_variant_get("_listed", "$[0]", "variant"))).drop("_listed")
    return _with_fields(with_v, F.when(F.col("body").isNull(), F.lit("no_body"))
                        .when(F.col("_v").isNull(), F.lit("bad_json")))


def _with_fields(with_v: DataFrame, unreadable: Column) -> DataFrame:
    """Add the reject reason (``unreadable`` says why there is no ``_v``) and the extracted fields."""
    reason = F.when(F.col("http_status") != 200, F.lit("http_status")).otherwise(
        F.coalesce(unreadable, F.when(~_temperature_is_numeric(F.col("_v")), F.lit("no_temperature"))))
    return with_v.select(
        "*", reason.alias("reason"),
        F.try_variant_get("_v", "$.name", "string").alias("name"),
        F.try_variant_get("_v", "$.timezone", "int").alias("timezone"),
        _temperature(F.col("_v"), "decimal(20,6)").alias("_temp_exact"))


def valid(payloads: DataFrame) -> DataFrame:
    return parsed(payloads).where(F.col("reason").isNull())


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The fields the weather jobs use, from every payload (NULL where absent or unreadable)."""
    p = parsed(read_payloads(spark, folder))
    return p.select("payload_id", "provider", "name", "timezone",
                    _temperature(F.col("_v"), "double").alias("temp"))


def rejects(payloads: DataFrame) -> DataFrame:
    return rejects_of(parsed(payloads))


def rejects_of(fields: DataFrame) -> DataFrame:
    """The rejects among payloads that ``parsed`` has read."""
    return fields.where(F.col("reason").isNotNull()).select("payload_id", "provider", "city", "polled_at", "reason")


def weather_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Payloads that cannot give a reading, each with the first reason that applies."""
    result = rejects(read_payloads(spark, folder))
    target = out or job_path(spark, folder, "weather_rejects")
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def readings(payloads: DataFrame) -> DataFrame:
    """One reading per (city, poll time) from valid feed_a payloads, smallest payload_id
    first; ``polled_city`` keeps the polled city for idempotent appends."""
    return readings_of(parsed(payloads.where(F.col("provider") == "feed_a")))


def readings_of(fields: DataFrame) -> DataFrame:
    """The readings among payloads that ``parsed`` has read."""
    a = fields.where((F.col("provider") == "feed_a") & F.col("reason").isNull())
    first = (a.groupBy("city", "polled_at")
             .agg(F.min(F.struct("payload_id", "name", "timezone", "_temp_exact")).alias("_r")))
    return first.select(
        F.col("_r.payload_id").alias("payload_id"), F.col("city").alias("polled_city"),
        F.col("_r.name").alias("city"),
        celsius_from_kelvin(F.col("_r._temp_exact")).alias("temperature_c"),
        F.col("polled_at").alias("utc_time"),
        offset_text(F.col("_r.timezone")).alias("time_zone"))


def append_readings(spark: SparkSession, new: DataFrame, target: str) -> DataFrame:
    """Insert readings whose (polled city, time) is not yet in the log, numbering them after
    the log's highest id in (time, payload_id) order. A rerun inserts nothing.

    The log is partitioned by 30-day span of the reading time (a zone-free key), so the
    check against stored readings reads only the spans present in ``new``.
    """
    new = new.withColumn("_span", reading_span("utc_time"))
    existing = read_if_exists(spark, target)
    if existing is not None:
        spans = new.select("_span").distinct()
        stored = existing.join(F.broadcast(spans), "_span", "left_semi").select("polled_city", "utc_time")
        new = new.join(stored, ["polled_city", "utc_time"], "left_anti")
        top = existing.select(F.coalesce(F.max("reading_id"), F.lit(0))).scalar()
    else:
        top = F.lit(0)
    numbered = assign_ids(new, ["utc_time", "payload_id"], start_after=top, out="reading_id")
    numbered = numbered.select(*READING_COLUMNS, "polled_city", "payload_id", "_span").checkpoint(eager=True)
    numbered.hint("rebalance", F.col("_span")).write.mode("append").partitionBy("_span").parquet(target)
    return spark.read.parquet(target)


def weather_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append provider A readings to the weather log (rejects written aside) and return the log.

    Without ``out`` a new log is started, which holds exactly the readings of ``folder``.
    """
    payloads = read_payloads(spark, folder)
    base = out or job_path(spark, folder, f"weather/{uuid.uuid4().hex}")
    rejects(payloads).write.mode("overwrite").parquet(f"{base}/rejects")
    log = append_readings(spark, readings(payloads), f"{base}/log")
    return log.select(*READING_COLUMNS)


def two_providers(payloads: DataFrame) -> DataFrame:
    """Both providers' temperatures per (city, hour of the poll); smallest payload_id wins."""
    return _paired(valid(payloads))


def _paired(ok: DataFrame) -> DataFrame:
    wide = side_by_side(ok.withColumn("poll_hour", utc_hour("polled_at")), ["city", "poll_hour"], "provider", {"feed_a": "a", "feed_b": "b"},
                        ["_temp_exact", "timezone"], pick="payload_id")
    return wide.select(
        "city", "poll_hour",
        celsius_from_kelvin(F.col("_temp_exact_a")).alias("temp_a_c"),
        F.col("_temp_exact_b").cast("double").alias("temp_b_c"),
        offset_text(F.col("timezone_a")).alias("time_zone"))


def weather_two_providers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the payloads' (city, hour) rows into the two-provider log and return the log.

    Without ``out`` a new log is started.
    """
    return merge_pairs(spark, two_providers(read_payloads(spark, folder)),
                       out or job_path(spark, folder, f"weather_two_providers/{uuid.uuid4().hex}"))


def merge_pairs(spark: SparkSession, pairs: DataFrame, target: str) -> DataFrame:
    """Merge (city, hour) rows into the log at ``target`` and return the log.

    A provider that lands after the other fills its column of the stored hour. Only the
    30-day spans that ``pairs`` touches are rewritten.
    """
    rows = pairs.withColumn("_span", F.floor(F.unix_timestamp("poll_hour") / (30 * 86400)).cast("int"))
    existing = read_if_exists(spark, target)
    if existing is not None:
        key, values = ["city", "poll_hour", "_span"], ["temp_a_c", "temp_b_c", "time_zone"]
        stored = existing.join(rows.select("_span").distinct(), "_span", "left_semi").withColumnsRenamed(
            {c: f"_old_{c}" for c in values})
        rows = rows.join(stored, key, "full_outer").select(
            *key, *[F.coalesce(c, f"_old_{c}").alias(c) for c in values])
    (rows.checkpoint(eager=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_span").parquet(target))
    return spark.read.parquet(target).drop("_span")


def messages(pairs: DataFrame) -> DataFrame:
    """One report text per row where both providers have a temperature."""
    both = pairs.where(F.col("temp_a_c").isNotNull() & F.col("temp_b_c").isNotNull())
    text = F.concat(F.lit("Weather in "), F.col("city"), F.lit(" at "),
                    format_utc(F.col("poll_hour"), "yyyy-MM-dd HH:mm"),
                    F.lit(": feed_b "), fixed_decimal_text(F.col("temp_b_c")),
                    F.lit(" °C, feed_a "), fixed_decimal_text(F.col("temp_a_c")), F.lit(" °C"))
    return both.select("city", "poll_hour", text.alias("message"))


def weather_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the report texts to the outbox table and return them."""
    result = messages(two_providers(read_payloads(spark, folder)))
    target = out or job_path(spark, folder, "weather_outbox")
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# One landed line: the response as its provider sent it, inside the poll's own fields. The
# provider and the landing day come from the folder names.
LANDED_SCHEMA = ("payload_id long, city string, polled_at timestamp, http_status int, landed_at timestamp, "
                 "response variant, _broken string, provider string, landed_on date")


def load_landed(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The whole weather job over landed JSON lines in ``path/provider=.../landed_on=...``.

    Writes below ``out``: ``payloads`` (each line with its fields and, where it gives no reading,
    the reason), ``log`` (both providers side by side) and ``outbox`` (report messages). Returns a
    load report per folder: its lines (``payloads``), those whose temperature is in the log
    (``logged``), those that an earlier payload of the same poll had (``repeated``) and the rest
    (``rejected``, broken lines included). A rerun changes nothing.
    """
    lines = read_json_lines(spark, path, LANDED_SCHEMA, broken="_broken").withColumnRenamed("response", "_v")
    fields = _with_fields(lines, F.when(F.col("_broken").isNotNull(), F.lit("bad_json"))
                          .when(F.col("_v").isNull(), F.lit("no_body")))
    payloads = replace_table(fields.drop("_v"), f"{out}/payloads")
    ok = payloads.where(F.col("reason").isNull())
    pairs = _paired(ok).checkpoint(eager=True)
    merge_pairs(spark, pairs, f"{out}/log")
    replace_table(messages(pairs), f"{out}/outbox")

    folder = ["provider", "landed_on"]
    first = ok.groupBy("provider", "city", utc_hour("polled_at")).agg(
        F.min(F.struct("payload_id", "landed_on"))["landed_on"].alias("landed_on"))
    logged = first.groupBy(*folder).agg(F.count(F.lit(1)).alias("_logged"))
    folders = payloads.groupBy(*folder).agg(
        F.count(F.lit(1)).alias("payloads"), F.count("reason").alias("rejected")).join(logged, folder, "left")
    kept = F.coalesce("_logged", F.lit(0))
    return folders.select(*folder, "payloads", kept.alias("logged"),
                          (F.col("payloads") - F.col("rejected") - kept).alias("repeated"), "rejected")


def local_days(pairs: DataFrame) -> DataFrame:
    """Per city and day of its own calendar: readings, lowest, highest and mean temperature, and
    the mean distance between the two providers where both have one."""
    local = F.unix_seconds("poll_hour") + offset_seconds("time_zone")
    rows = pairs.where(F.col("temp_a_c").isNotNull() & F.col("time_zone").isNotNull()).withColumn(
        "local_day", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(local / 86400).cast("int")))
    days = rows.groupBy("city", "local_day").agg(
        F.count(F.lit(1)).alias("hours"), F.min("temp_a_c").alias("min_c"), F.max("temp_a_c").alias("max_c"),
        F.sum((F.col("temp_a_c") * 100).cast("long")).alias("_cents"),
        F.avg(F.abs(F.col("temp_a_c").cast("double") - F.col("temp_b_c"))).alias("provider_gap_c"))
    return days.select("city", "local_day", "hours", "min_c", "max_c",
                       mean_of_cents("_cents", "hours").alias("mean_c"), "provider_gap_c")


def weather_local_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperatures per city in local calendar days."""
    return local_days(two_providers(read_payloads(spark, folder)))


def first_deliveries(payloads: DataFrame) -> DataFrame:
    """(provider, city, polled_at, temperature) of each reading, from its smallest payload_id."""
    first = valid(payloads).groupBy("provider", "city", "polled_at").agg(
        F.min(F.struct("payload_id", "_temp_exact"))["_temp_exact"].alias("temperature"))
    return first


MATCH_SECONDS = 3 * 3600


def weather_feed_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed_a reading with the latest feed_b reading of its city, at most three hours old."""
    both = first_deliveries(read_payloads(spark, folder))
    a, b = (both.where(F.col("provider") == feed).drop("provider") for feed in ("feed_a", "feed_b"))
    return latest_before(a, b, ["city"], "polled_at", MATCH_SECONDS).select(
        "city", "polled_at", celsius_from_kelvin(F.col("temperature")).alias("temp_a_c"),
        F.col("match.polled_at").alias("b_polled_at"), F.col("match.temperature").cast("double").alias("temp_b_c"))


def mean_of_cents(total: str, count: str) -> Column:
    """Mean of ``count`` values that sum to ``total`` hundredths, rounded to hundredths with halves away from zero."""
    cents = F.expr(f"sign({total}) * ((2 * abs({total}) + {count}) div (2 * {count}))")
    return (cents.cast("decimal(18,0)") / 100).cast("decimal(7,2)")


def unusual_readings(pairs: DataFrame, days: int = 7) -> DataFrame:
    """How far each hour's temperature lies from its city's mean over the ``days`` before it."""
    rows = pairs.where(F.col("temp_a_c").isNotNull()).select("city", "poll_hour", "temp_a_c")
    week = with_trailing(rows, ["city"], "poll_hour", days * 86400, {
        "n_before": F.count(F.lit(1)), "_total": F.sum((F.col("temp_a_c") * 100).cast("long"))})
    mean = F.when(F.col("n_before") > 0, mean_of_cents("_total", "n_before"))
    return week.withColumn("mean_before_c", mean).select(
        "city", "poll_hour", "temp_a_c", "n_before", "mean_before_c",
        (F.col("temp_a_c") - F.col("mean_before_c")).cast("decimal(8,2)").alias("distance_c"))


def weather_unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every temperature from its city's week before."""
    return unusual_readings(two_providers(read_payloads(spark, folder)))


def timed_readings(payloads: DataFrame) -> DataFrame:
    """(city, polled_at, first, _day) of each feed_a reading.

    ``first`` is the smallest payload_id and its temperature among the deliveries that landed at
    most 24 hours after the end of the reading's UTC day, NULL if all came later.
    """
    day = F.floor(F.unix_seconds("polled_at") / 86400).cast("int")
    timely = F.unix_micros("landed_at") <= (day.cast("long") + 2) * 86400 * 1_000_000
    return (valid(payloads.where(F.col("provider") == "feed_a")).withColumn("_day", day)
            .groupBy("city", "polled_at", "_day").agg(F.min(F.when(timely, F.struct("payload_id", "_temp_exact"))).alias("first")))


def daily_temperatures(timed: DataFrame) -> DataFrame:
    """Readings, extremes and mean per city and UTC day, and how many readings came too late."""
    days = timed.withColumn("_c", celsius_from_kelvin(F.col("first._temp_exact"))).groupBy("city", "_day").agg(
        F.count("_c").alias("readings"), F.min("_c").alias("min_c"), F.max("_c").alias("max_c"),
        F.sum((F.col("_c") * 100).cast("long")).alias("_cents"), F.count(F.lit(1)).alias("_all"))
    return days.select("city", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias("day"), "readings", "min_c", "max_c",
                       F.when(F.col("readings") > 0, mean_of_cents("_cents", "readings")).alias("mean_c"),
                       (F.col("_all") - F.col("readings")).alias("late_readings"), "_day")


def route(readings_df: DataFrame, threshold: int = 15) -> DataFrame:
    """Label a reading 'warm' when its temperature, truncated toward zero, is at least
    ``threshold``, else 'cold'."""
    warm = F.col("temperature_c").cast("int") >= threshold
    return readings_df.withColumn("label", F.when(warm, F.lit("warm")).otherwise(F.lit("cold")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TEMP_TYPE = """CASE provider WHEN 'feed_a' THEN json_type(body, '$.main.temp')
                     WHEN 'feed_b' THEN json_type(body, '$.fact.temp') END"""
_TEMP_TEXT = """CASE provider WHEN 'feed_a' THEN json_extract_string(body, '$.main.temp')
                     WHEN 'feed_b' THEN json_extract_string(body, '$.fact.temp') END"""

PARSED_CTE = f"""
p AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN coalesce({_TEMP_TYPE} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false) = false
           THEN 'no_temperature' END AS reason,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.timezone') AS INTEGER) END AS timezone,
    CASE WHEN json_valid(body) THEN TRY_CAST({_TEMP_TEXT} AS DOUBLE) END AS temp,
    CASE WHEN json_valid(body) THEN TRY_CAST({_TEMP_TEXT} AS DECIMAL(20,6)) END AS temp_exact
  FROM weather_payloads)"""


def _offset_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '+' END) || "
            f"lpad(CAST(abs({x}) // 3600 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST((abs({x}) % 3600) // 60 AS VARCHAR), 2, '0') END")


PAYLOAD_FIELDS_SQL = f"WITH {PARSED_CTE} SELECT payload_id, provider, name, timezone, temp FROM p"

WEATHER_REJECTS_SQL = f"""WITH {PARSED_CTE}
SELECT payload_id, provider, city, polled_at, reason FROM p WHERE reason IS NOT NULL"""

WEATHER_LOG_SQL = f"""WITH {PARSED_CTE},
r AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, polled_at ORDER BY payload_id) AS rn
        FROM p WHERE provider = 'feed_a' AND reason IS NULL) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY polled_at, payload_id) AS reading_id, name AS city,
       CAST(round(temp_exact - 273.15, 2) AS DECIMAL(7,2)) AS temperature_c,
       polled_at AS utc_time, {_offset_sql('timezone')} AS time_zone
FROM r"""

TWO_PROVIDERS_CTE = f"""{PARSED_CTE},
v AS (SELECT *, date_trunc('hour', polled_at) AS poll_hour FROM p WHERE reason IS NULL),
a AS (SELECT city, poll_hour, arg_min(temp_exact, payload_id) AS t, arg_min(timezone, payload_id) AS tz
      FROM v WHERE provider = 'feed_a' GROUP BY city, poll_hour),
b AS (SELECT city, poll_hour, arg_min(temp_exact, payload_id) AS t
      FROM v WHERE provider = 'feed_b' GROUP BY city, poll_hour),
w AS (SELECT coalesce(a.city, b.city) AS city, coalesce(a.poll_hour, b.poll_hour) AS poll_hour,
             CAST(round(a.t - 273.15, 2) AS DECIMAL(7,2)) AS temp_a_c, CAST(b.t AS DOUBLE) AS temp_b_c,
             {_offset_sql('a.tz')} AS time_zone
      FROM a FULL OUTER JOIN b ON a.city = b.city AND a.poll_hour = b.poll_hour)"""

WEATHER_TWO_PROVIDERS_SQL = f"WITH {TWO_PROVIDERS_CTE} SELECT * FROM w"

WEATHER_MESSAGES_SQL = f"""WITH {TWO_PROVIDERS_CTE}
SELECT city, poll_hour,
       'Weather in ' || city || ' at ' || strftime(poll_hour AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') ||
       ': feed_b ' || CAST(CAST(round(CAST(temp_b_c AS DECIMAL(20,6)), 2) AS DECIMAL(20,2)) AS VARCHAR) ||
       ' °C, feed_a ' || CAST(temp_a_c AS VARCHAR) || ' °C' AS message
FROM w WHERE temp_a_c IS NOT NULL AND temp_b_c IS NOT NULL"""

WEATHER_LOCAL_DAYS_SQL = f"""WITH {TWO_PROVIDERS_CTE},
l AS (
  SELECT *, CAST(poll_hour AT TIME ZONE 'UTC' + (CASE WHEN time_zone[1] = '-' THEN -1 ELSE 1 END)
            * to_minutes(CAST(time_zone[2:3] AS INTEGER) * 60 + CAST(time_zone[5:6] AS INTEGER)) AS DATE) AS local_day,
         CAST(temp_a_c * 100 AS BIGINT) AS cents
  FROM w WHERE temp_a_c IS NOT NULL AND time_zone IS NOT NULL)
SELECT city, local_day, count(*) AS hours, min(temp_a_c) AS min_c, max(temp_a_c) AS max_c,
       CAST(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) / 100 AS mean_c,
       avg(abs(CAST(temp_a_c AS DOUBLE) - temp_b_c)) AS provider_gap_c
FROM l GROUP BY city, local_day"""

WEATHER_FEED_MATCH_SQL = f"""WITH {PARSED_CTE},
r AS (SELECT provider, city, polled_at, arg_min(temp_exact, payload_id) AS t FROM p WHERE reason IS NULL GROUP BY ALL)
SELECT a.city, a.polled_at, CAST(round(a.t - 273.15, 2) AS DECIMAL(7,2)) AS temp_a_c,
       CASE WHEN a.polled_at - b.polled_at <= INTERVAL 3 HOUR THEN b.polled_at END AS b_polled_at,
       CASE WHEN a.polled_at - b.polled_at <= INTERVAL 3 HOUR THEN CAST(b.t AS DOUBLE) END AS temp_b_c
FROM (FROM r WHERE provider = 'feed_a') a ASOF LEFT JOIN (FROM r WHERE provider = 'feed_b') b
  ON a.city = b.city AND a.polled_at >= b.polled_at"""


def _mean_sql(total: str, count: str) -> str:
    return f"CAST(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})) AS DECIMAL(18,0)) / 100"


WEATHER_UNUSUAL_READINGS_SQL = f"""WITH {TWO_PROVIDERS_CTE},
u AS (SELECT city, poll_hour, temp_a_c, count(*) OVER s AS n, sum(CAST(temp_a_c * 100 AS BIGINT)) OVER s AS t
      FROM w WHERE temp_a_c IS NOT NULL
      WINDOW s AS (PARTITION BY city ORDER BY poll_hour RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT city, poll_hour, temp_a_c, n AS n_before, CASE WHEN n > 0 THEN {_mean_sql('t', 'n')} END AS mean_before_c,
       temp_a_c - CASE WHEN n > 0 THEN {_mean_sql('t', 'n')} END AS distance_c
FROM u"""

DAILY_TEMPERATURES_SQL = f"""WITH {PARSED_CTE},
d AS (SELECT city, polled_at, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, payload_id, temp_exact,
             epoch_us(landed_at) <= (epoch_us(polled_at) // 86400000000 + 2) * 86400000000 AS timely
      FROM p WHERE provider = 'feed_a' AND reason IS NULL),
r AS (SELECT city, day, polled_at,
             CAST(round(arg_min(temp_exact, payload_id) FILTER (WHERE timely) - 273.15, 2) AS DECIMAL(7,2)) AS c
      FROM d GROUP BY ALL)
SELECT city, day, count(c) AS readings, min(c) AS min_c, max(c) AS max_c,
       CASE WHEN count(c) > 0 THEN {_mean_sql('sum(CAST(c * 100 AS BIGINT))', 'count(c)')} END AS mean_c,
       count(*) - count(c) AS late_readings
FROM r GROUP BY city, day"""
