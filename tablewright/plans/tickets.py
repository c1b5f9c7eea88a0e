"""Service-desk ticket jobs over the field-change export ``ticket_changes``.

The export holds one row per field change: (change_id, objectid, restime epoch
seconds, fieldname, fieldvalue, loaded_at). Re-exported rows repeat a change_id.
Status and assigned-group changes (field names ``status`` and ``gname2``, matched
ignoring case) drive the state timeline; the other jobs derive from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.dates import format_utc
from tablewright.functions.text import recode
from tablewright.operators.ordered import number_within, with_previous
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.timeline import (DEFAULT_CHUNK_ROWS, history_text, state_timeline,
                                            time_in_state, with_time_chunks)
from tablewright.session import checkpoint_root, job_path, table_path
from tablewright.sources.jdbc import read_jdbc, write_jdbc
from tablewright.sources.sinks import replace_table

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("objectid", T.LongType()),
    T.StructField("restime", T.LongType()),
    T.StructField("fieldname", T.StringType()),
    T.StructField("fieldvalue", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Tracked fields: output column -> field name in the export (matched ignoring case).
TRACKED_FIELDS = {"status": "status", "group_name": "gname2"}

# Status codes of the readable history, matched exactly; anything else is 'ИС'.
STATUS_CODES = {
    "Зарегистрирован": "ЗР",
    "Назначен": "НЗ",
    "Закрыт": "ЗТ",
    "В работе": "ВР",
    "Решен": "РШ",
}
OTHER_STATUS_CODE = "ИС"

# Compact history: registered -> 'ЗР', every other status (NULL included) -> 'ПР'.
COMPACT_CODES = {"Зарегистрирован": "ЗР"}
COMPACT_OTHER_CODE = "ПР"

TIMELINE_COLUMNS = ["objectid", "restime", "hours", "status", "group_name", "assigned"]


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change export with its declared schema."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(table_path(folder, "ticket_changes"))


def timeline_of(changes: DataFrame, initial: str | None = None, keep_seconds: bool = False,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, carry_in: DataFrame | None = None) -> DataFrame:
    """The ticket state timeline (see ``operators.timeline.state_timeline``)."""
    return state_timeline(changes, TRACKED_FIELDS, flag_field="group_name", initial=initial,
                          keep_seconds=keep_seconds, chunk_rows=chunk_rows, carry_in=carry_in)


def history_line(timeline: DataFrame) -> F.Column:
    """'yyyy-MM-dd HH:mm', two spaces, status code, and two spaces + group when present."""
    minute = format_utc(F.col("restime"), "yyyy-MM-dd HH:mm")
    code = recode(F.col("status"), STATUS_CODES, OTHER_STATUS_CODE)
    group = F.when(F.col("group_name").isNotNull(), F.concat(F.lit("  "), F.col("group_name")))
    return F.concat(minute, F.lit("  "), code, F.coalesce(group, F.lit("")))


def compact_line(timeline: DataFrame) -> F.Column:
    """UTC year, code, group joined by single spaces; NULL (no line) without a group."""
    year = format_utc(F.col("restime"), "yyyy")
    code = recode(F.col("status"), COMPACT_CODES, COMPACT_OTHER_CODE)
    return F.when(F.col("group_name").isNotNull(),
                  F.concat_ws(" ", year, code, F.col("group_name")))


def strict_line(timeline: DataFrame) -> F.Column:
    """The readable history line, or no line at all when the group is NULL (the way string
    concatenation with a NULL behaves in the database version of the history)."""
    return F.when(F.col("group_name").isNotNull(), history_line(timeline))


def histories(timeline_internal: DataFrame) -> DataFrame:
    return history_text(timeline_internal, history_line(timeline_internal), sep="\n")


def strict_histories(timeline_internal: DataFrame) -> DataFrame:
    return history_text(timeline_internal, strict_line(timeline_internal), sep="\n")


def compact_histories(timeline_internal: DataFrame) -> DataFrame:
    return history_text(timeline_internal, compact_line(timeline_internal), sep="\r\n")


def status_means(timeline_internal: DataFrame) -> DataFrame:
    return time_in_state(timeline_internal, "status")


# ---------------------------------------------------------------------------
# Jobs


def ticket_log_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the export as a change log: one row per change_id, bad rows quarantined.

    Rows missing change_id, objectid, restime or fieldname go to ``<out>_quarantine``
    with a reason. The log replaces the previous load, so a rerun gives the same table.
    """
    changes = read_changes(spark, folder)
    required = ["change_id", "objectid", "restime", "fieldname"]
    reason = None
    for c in required:
        reason = (F.when(F.col(c).isNull(), F.lit(f"null {c}")) if reason is None
                  else reason.when(F.col(c).isNull(), F.lit(f"null {c}")))
    tagged = changes.withColumn("_reason", reason)
    target = out or job_path(spark, folder, "ticket_change_log")
    replace_table(tagged.where(F.col("_reason").isNotNull())
                  .withColumnRenamed("_reason", "reason"), target + "_quarantine")
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["change_id"])
    return replace_table(clean, target)


def ticket_timeline(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-ticket state timeline, written to the timeline table."""
    timeline = timeline_of(read_changes(spark, folder))
    return replace_table(timeline, out or job_path(spark, folder, "ticket_timeline"))


def ticket_timeline_blank_start(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline whose status and group start as '' instead of NULL."""
    return timeline_of(read_changes(spark, folder), initial="")


def ticket_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One readable history text per ticket, written to the history table."""
    internal = timeline_of(read_changes(spark, folder), keep_seconds=True)
    return replace_table(histories(internal), out or job_path(spark, folder, "ticket_history"))


def ticket_history_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Readable history per ticket where a row without a group gives no line (NULL history
    when no row has a group)."""
    return strict_histories(timeline_of(read_changes(spark, folder), keep_seconds=True))


def ticket_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact CRLF-joined history per ticket; rows without a group give no line."""
    return compact_histories(timeline_of(read_changes(spark, folder), keep_seconds=True))


def mean_time_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours per status: summed hours / distinct tickets with that status."""
    return status_means(timeline_of(read_changes(spark, folder), keep_seconds=True))


def mean_time_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours per assigned group: summed hours / distinct tickets the group held."""
    return time_in_state(timeline_of(read_changes(spark, folder), keep_seconds=True), "group_name")


def ticket_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline rows per status value (exact text; NULL is its own value)."""
    return (timeline_of(read_changes(spark, folder)).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n")))


def approx_tickets_per_status(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tickets per status, for very large logs."""
    return (timeline_of(read_changes(spark, folder)).groupBy("status")
            .agg(F.approx_count_distinct("objectid", rsd).cast("double").alias("tickets_est")))


def backlog(timeline_internal: DataFrame) -> DataFrame:
    """(day, status, tickets): how many tickets stood in each status at the end of every UTC day.

    A ticket counts from its first day on. Its last row of a day adds it to a status and takes it
    out of the one it had, so only these changes are summed up, never tickets times days.
    """
    checkpoint_root(timeline_internal.sparkSession)
    per_day = (timeline_internal.groupBy("objectid", F.floor(F.col("_t") / 86400).cast("int").alias("_day"))
               .agg(F.max(F.struct("_t", "status"))["status"].alias("status")))
    w = Window.partitionBy("objectid").orderBy("_day")
    left = per_day.select(F.lead("_day").over(w).alias("_day"), "status", F.lit(-1).alias("_change"))
    changes = (per_day.select("_day", "status", F.lit(1).alias("_change"))
               .unionByName(left.where(F.col("_day").isNotNull()))
               .groupBy("_day", "status").agg(F.sum("_change").alias("_change")).checkpoint(eager=True))
    by_status = Window.partitionBy("status").orderBy("_day")
    final_day = changes.select(F.max("_day")).scalar()
    spells = changes.select(
        "status", "_day", F.sum("_change").over(by_status).alias("tickets"),
        F.coalesce(F.lead("_day").over(by_status) - 1, final_day).alias("_until"))
    days = spells.where(F.col("tickets") > 0).withColumn("_day", F.explode(F.sequence("_day", "_until")))
    return days.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias("day"),
                       "status", "tickets")


def ticket_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per status at the end of every day of the log, quiet days included."""
    return backlog(timeline_of(read_changes(spark, folder), keep_seconds=True))


def status_starts(timeline_internal: DataFrame) -> DataFrame:
    """The timeline rows (objectid, _chunk, _t, status) with which a ticket's stay in a status begins."""
    rows = timeline_internal.select("objectid", "_chunk", "_t", "status")
    before = with_previous(rows, ["status"], "objectid", "_t", "_chunk")
    return before.where(F.col("previous").isNull()
                        | ~F.col("status").eqNullSafe(F.col("previous.status"))).drop("previous")


def status_pairs(timeline_internal: DataFrame) -> DataFrame:
    """(from_status, to_status) of every kind of move between a ticket's successive stays."""
    moved = with_previous(status_starts(timeline_internal), ["status"], "objectid", "_t", "_chunk")
    return moved.where(F.col("previous").isNotNull()).select(
        F.col("previous.status").alias("from_status"), F.col("status").alias("to_status")).distinct()


def status_moves(timeline_internal: DataFrame) -> DataFrame:
    """(from_status, to_status, moves, tickets, median_hours) between a ticket's successive stays.

    A stay is a run of timeline rows with one status (NULL is a status too); the hours run from
    the start of the stay left to the start of the next one.
    """
    checkpoint_root(timeline_internal.sparkSession)
    starts = status_starts(timeline_internal)
    moves = (with_previous(starts, ["status"], "objectid", "_t", "_chunk")
             .where(F.col("previous").isNotNull())
             .select("objectid", F.struct(F.col("previous.status").alias("from_status"),
                                          F.col("status").alias("to_status")).alias("move"),
                     ((F.col("_t") - F.col("previous._t")) / F.lit(3600.0)).alias("hours"))
             .checkpoint(eager=True))
    counts = (moves.groupBy("move", "objectid").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("move").agg(F.sum("_n").alias("moves"), F.count(F.lit(1)).alias("tickets")))
    medians = exact_quantiles(moves, "move", "hours", [0.5], ["median_hours"])
    return counts.join(medians, "move").select("move.*", "moves", "tickets", "median_hours")


def ticket_status_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between statuses: how many, by how many tickets, and the median hours before them."""
    return status_moves(timeline_of(read_changes(spark, folder), keep_seconds=True))


def ticket_change_numbers(spark: SparkSession, folder: str,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number every ticket's changes 1, 2, ... by (restime, change_id); copies count once."""
    changes = read_changes(spark, folder).select(
        "change_id", "restime", F.struct("objectid").alias("_ticket"))
    chunked = (with_time_chunks(changes, "_ticket", "restime", chunk_rows)
               .where(F.col("restime").isNotNull())
               .repartition("_ticket", "_chunk")
               # Copies share objectid and restime, so they meet in one partition and
               # de-duplicate without another exchange.
               .dropDuplicates(["_ticket", "_chunk", "change_id"]))
    numbered = number_within(chunked, "_ticket", ["restime", "change_id"], "_chunk")
    return numbered.select("change_id", F.col("_ticket.objectid").alias("objectid"), "seq")


def _distinct_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """Status and group rows, one per change_id, partitioned by (objectid, restime)."""
    key = F.lower(F.col("fieldname"))
    return (read_changes(spark, folder)
            .select("change_id", "objectid", "restime", key.alias("_field"), "fieldvalue")
            .where(F.col("_field").isin("status", "gname2"))
            .repartition("objectid", "restime")
            .dropDuplicates(["objectid", "restime", "change_id"]))


def ticket_spine_join(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (ticket, second) spine left-joined to distinct status and group values.

    Simultaneous values multiply rows, as chained left joins do.
    """
    tracked = _distinct_tracked(spark, folder)
    spine = tracked.select("objectid", "restime").distinct()
    status = (tracked.where(F.col("_field") == "status")
              .select("objectid", "restime", F.col("fieldvalue").alias("status")).distinct())
    group = (tracked.where(F.col("_field") == "gname2")
             .select("objectid", "restime", F.col("fieldvalue").alias("group_name")).distinct())
    return (spine.join(status, ["objectid", "restime"], "left")
            .join(group, ["objectid", "restime"], "left")
            .select("objectid", "restime", "status", "group_name"))


def ticket_status_group_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of status and group changes on (ticket, second), keys merged."""
    tracked = _distinct_tracked(spark, folder)
    status = (tracked.where(F.col("_field") == "status")
              .select("objectid", "restime", F.col("fieldvalue").alias("status")))
    group = (tracked.where(F.col("_field") == "gname2")
             .select("objectid", "restime", F.col("fieldvalue").alias("group_name"),
                     F.lit(1).alias("_g")))
    joined = status.join(group, ["objectid", "restime"], "full")
    return joined.select("objectid", "restime", "status", "group_name",
                         F.coalesce(F.col("_g"), F.lit(0)).cast("int").alias("assigned"))


def ticket_lifecycle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole ticket job: one read of the export; timeline, histories and mean time per
    status written (each replacing the previous run); returns the mean-time rows."""
    base = out or job_path(spark, folder, "ticket_lifecycle")
    internal = timeline_of(read_changes(spark, folder), keep_seconds=True).checkpoint(eager=True)
    replace_table(internal.select(*TIMELINE_COLUMNS), f"{base}/timeline")
    replace_table(histories(internal), f"{base}/history")
    return replace_table(status_means(internal), f"{base}/mean_time_per_state")


# Declared database column types of the timeline table (text stays the dialect's
# default large-text type, which accepts NULL and any length).
TIMELINE_DB_TYPES = "objectid BIGINT, restime TIMESTAMP, hours DOUBLE, assigned INTEGER"


def _embedded_url(spark: SparkSession, folder: str) -> str:
    return "jdbc:derby:" + job_path(spark, folder, "embedded_db") + ";create=true"


def write_timeline_db(spark: SparkSession, folder: str, url: str) -> DataFrame:
    """Write the timeline to the database table TICKET_TIMELINE (replacing it); returns the
    timeline as written."""
    timeline = timeline_of(read_changes(spark, folder)).checkpoint(eager=True)
    write_jdbc(timeline, url, "TICKET_TIMELINE", "overwrite", column_types=TIMELINE_DB_TYPES,
               properties={"pushDownPredicate": "false"})
    return timeline


def jdbc_roundtrip(spark: SparkSession, folder: str, url: str | None = None,
                   partitions: int = 4) -> DataFrame:
    """Write the timeline to a database table with declared types (replacing any earlier
    table) and read it back in parallel objectid ranges.

    Without ``url`` an embedded database private to this process is created below the
    shared folder.
    """
    url = url or _embedded_url(spark, folder)
    timeline = write_timeline_db(spark, folder, url)
    low, high = timeline.agg(F.min("objectid"), F.max("objectid")).first()
    back = read_jdbc(spark, url, "TICKET_TIMELINE", partition_column="OBJECTID",
                     lower=int(low or 0), upper=int(high or 0) + 1, partitions=partitions,
                     properties={"pushDownPredicate": "false"})
    names = {c: c.lower() for c in back.columns}
    return back.withColumnsRenamed(names).select(*TIMELINE_COLUMNS)


# Column names are the quoted lower-case names Spark created.
TICKET_COUNTS_DB_QUERY = 'SELECT "objectid", COUNT(*) AS "n" FROM TICKET_TIMELINE GROUP BY "objectid"'


def jdbc_ticket_counts(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Write the timeline to the database, then read each ticket's row count, computed there through a
    pushed-down query; only the grouped result crosses the connection."""
    url = url or _embedded_url(spark, folder)
    write_timeline_db(spark, folder, url)
    counted = read_jdbc(spark, url, query=TICKET_COUNTS_DB_QUERY)
    return counted.select("objectid", F.col("n").cast("long").alias("n"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

TIMELINE_CTE = """
kept AS (
  SELECT objectid, restime, change_id, lower(fieldname) AS f, fieldvalue
  FROM ticket_changes WHERE lower(fieldname) IN ('status', 'gname2')
),
sec AS (
  SELECT objectid, restime,
         arg_max(fieldvalue, change_id) FILTER (WHERE f = 'status' AND fieldvalue IS NOT NULL) AS st,
         arg_max(fieldvalue, change_id) FILTER (WHERE f = 'gname2' AND fieldvalue IS NOT NULL) AS gr
  FROM kept GROUP BY objectid, restime
),
tl AS (
  SELECT objectid, restime,
         lead(restime) OVER w - restime AS secs,
         last_value(st IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status,
         last_value(gr IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS group_name,
         CAST(CASE WHEN gr IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS assigned
  FROM sec WINDOW w AS (PARTITION BY objectid ORDER BY restime)
)"""

TICKET_TIMELINE_SQL = f"""WITH {TIMELINE_CTE}
SELECT objectid, to_timestamp(restime) AS restime, CAST(secs AS DOUBLE) / 3600 AS hours,
       status, group_name, assigned
FROM tl"""

TICKET_BACKLOG_DAILY_SQL = f"""WITH {TIMELINE_CTE},
days AS (SELECT unnest(range(min(restime) // 86400, max(restime) // 86400 + 1)) AS d FROM tl),
standing AS (
  SELECT d, status, row_number() OVER (PARTITION BY d, objectid ORDER BY restime DESC) AS back
  FROM days JOIN tl ON restime < (d + 1) * 86400)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, status, count(*) AS tickets
FROM standing WHERE back = 1 GROUP BY ALL"""

TICKET_STATUS_MOVES_SQL = f"""WITH {TIMELINE_CTE},
marked AS (
  SELECT objectid, restime, status, lag(status) OVER w AS earlier, row_number() OVER w AS n
  FROM tl WINDOW w AS (PARTITION BY objectid ORDER BY restime)),
stays AS (
  SELECT objectid, restime, status, lag(status) OVER w AS from_status, lag(restime) OVER w AS since
  FROM marked WHERE n = 1 OR status IS DISTINCT FROM earlier
  WINDOW w AS (PARTITION BY objectid ORDER BY restime))
SELECT from_status, status AS to_status, count(*) AS moves, count(DISTINCT objectid) AS tickets,
       median((restime - since) / 3600) AS median_hours
FROM stays WHERE since IS NOT NULL GROUP BY ALL"""

TICKET_TIMELINE_BLANK_START_SQL = f"""WITH {TIMELINE_CTE}
SELECT objectid, to_timestamp(restime) AS restime, CAST(secs AS DOUBLE) / 3600 AS hours,
       coalesce(status, '') AS status, coalesce(group_name, '') AS group_name, assigned
FROM tl"""

TICKET_HISTORY_SQL = f"""WITH {TIMELINE_CTE}
SELECT objectid, string_agg(line, chr(10) ORDER BY restime) AS history FROM (
  SELECT objectid, restime,
         strftime(make_timestamp(restime * 1000000), '%Y-%m-%d %H:%M') || '  ' ||
         CASE status WHEN 'Зарегистрирован' THEN 'ЗР' WHEN 'Назначен' THEN 'НЗ'
                     WHEN 'Закрыт' THEN 'ЗТ' WHEN 'В работе' THEN 'ВР'
                     WHEN 'Решен' THEN 'РШ' ELSE 'ИС' END ||
         coalesce('  ' || group_name, '') AS line
  FROM tl) GROUP BY objectid"""

TICKET_HISTORY_STRICT_SQL = f"""WITH {TIMELINE_CTE}
SELECT objectid, string_agg(line, chr(10) ORDER BY restime) AS history FROM (
  SELECT objectid, restime,
         strftime(make_timestamp(restime * 1000000), '%Y-%m-%d %H:%M') || '  ' ||
         CASE status WHEN 'Зарегистрирован' THEN 'ЗР' WHEN 'Назначен' THEN 'НЗ'
                     WHEN 'Закрыт' THEN 'ЗТ' WHEN 'В работе' THEN 'ВР'
                     WHEN 'Решен' THEN 'РШ' ELSE 'ИС' END || '  ' || group_name AS line
  FROM tl) GROUP BY objectid"""

TICKET_HISTORY_COMPACT_SQL = f"""WITH {TIMELINE_CTE}
SELECT objectid,
       string_agg(CASE WHEN group_name IS NOT NULL THEN
                    strftime(make_timestamp(restime * 1000000), '%Y') || ' ' ||
                    CASE WHEN status = 'Зарегистрирован' THEN 'ЗР' ELSE 'ПР' END || ' ' || group_name
                  END, chr(13) || chr(10) ORDER BY restime) AS history
FROM tl GROUP BY objectid"""

MEAN_TIME_PER_STATE_SQL = f"""WITH {TIMELINE_CTE}
SELECT status, count(*) AS tickets,
       coalesce(CAST(sum(s) AS DOUBLE) / 3600 / count(*), 0) AS mean_hours
FROM (SELECT status, objectid, sum(secs) AS s FROM tl GROUP BY status, objectid)
GROUP BY status"""

MEAN_TIME_PER_GROUP_SQL = f"""WITH {TIMELINE_CTE}
SELECT group_name, count(*) AS tickets,
       coalesce(CAST(sum(s) AS DOUBLE) / 3600 / count(*), 0) AS mean_hours
FROM (SELECT group_name, objectid, sum(secs) AS s FROM tl GROUP BY group_name, objectid)
GROUP BY group_name"""

TICKET_STATUS_COUNTS_SQL = f"""WITH {TIMELINE_CTE}
SELECT status, count(*) AS n FROM tl GROUP BY status"""

JDBC_TICKET_COUNTS_SQL = f"SELECT objectid, count(*) AS n FROM ({TICKET_TIMELINE_SQL}) GROUP BY objectid"
JDBC_ROUNDTRIP_SQL = TICKET_TIMELINE_SQL

TICKET_CHANGE_NUMBERS_SQL = """
SELECT change_id, objectid,
       CAST(row_number() OVER (PARTITION BY objectid ORDER BY restime, change_id) AS INTEGER) AS seq
FROM (SELECT DISTINCT change_id, objectid, restime FROM ticket_changes)"""

TICKET_SPINE_JOIN_SQL = """
WITH k AS (
  SELECT DISTINCT change_id, objectid, restime, lower(fieldname) AS f, fieldvalue
  FROM ticket_changes WHERE lower(fieldname) IN ('status', 'gname2')),
spine AS (SELECT DISTINCT objectid, restime FROM k),
s AS (SELECT DISTINCT objectid, restime, fieldvalue AS status FROM k WHERE f = 'status'),
g AS (SELECT DISTINCT objectid, restime, fieldvalue AS group_name FROM k WHERE f = 'gname2')
SELECT spine.objectid, spine.restime, s.status, g.group_name
FROM spine
LEFT JOIN s ON s.objectid = spine.objectid AND s.restime = spine.restime
LEFT JOIN g ON g.objectid = spine.objectid AND g.restime = spine.restime"""

TICKET_STATUS_GROUP_OUTER_SQL = """
WITH k AS (
  SELECT DISTINCT change_id, objectid, restime, lower(fieldname) AS f, fieldvalue
  FROM ticket_changes WHERE lower(fieldname) IN ('status', 'gname2')),
s AS (SELECT objectid, restime, fieldvalue AS status FROM k WHERE f = 'status'),
g AS (SELECT objectid, restime, fieldvalue AS group_name FROM k WHERE f = 'gname2')
SELECT coalesce(s.objectid, g.objectid) AS objectid, coalesce(s.restime, g.restime) AS restime,
       s.status, g.group_name,
       CAST(CASE WHEN g.objectid IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS assigned
FROM s FULL OUTER JOIN g ON s.objectid = g.objectid AND s.restime = g.restime"""

TICKET_LOG_LOAD_SQL = """
SELECT DISTINCT change_id, objectid, restime, fieldname, fieldvalue, loaded_at
FROM ticket_changes
WHERE change_id IS NOT NULL AND objectid IS NOT NULL AND restime IS NOT NULL
  AND fieldname IS NOT NULL"""
