"""Service-desk activity: bursts of work, group load, idle tickets and how statuses lead on.

All jobs start from the change export (see ``plans.tickets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.overlaps import with_overlaps
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.reach import reachable
from tablewright.operators.temporal import sessions, with_run_start
from tablewright.operators.timeline import DEFAULT_CHUNK_ROWS, carry_forward, with_time_chunks
from tablewright.plans.tickets import TIMELINE_CTE, read_changes, status_pairs, timeline_of
from tablewright.session import job_path
from tablewright.sources.sinks import replace_table

QUIET_SECONDS = 1800
IDLE_SECONDS = 7 * 86400
CLOSED = "Закрыт"
SPANS = (1, 7, 30)
# A sketch of 2**14 registers is off by 0.8 % as a rule and takes at most 16 kB a day.
SKETCH_BITS = 14


def ticket_change_bursts(spark: SparkSession, folder: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Changes of a ticket with at most half an hour between them, as one burst each."""
    changes = read_changes(spark, folder).select("objectid", "restime", "change_id").distinct()
    found = sessions(changes, "objectid", "restime", QUIET_SECONDS, chunk_rows)
    return found.select("objectid", F.timestamp_seconds("started").alias("started_at"),
                        F.timestamp_seconds("ended").alias("ended_at"), F.col("events").alias("changes"))


def group_stays(timeline_internal: DataFrame) -> DataFrame:
    """(objectid, group_name, started, ended): how long each group held a ticket without a break."""
    rows = timeline_internal.select("objectid", "_chunk", "_t", "group_name", (F.col("_t") + F.coalesce("_secs", F.lit(0))).alias("_until"))
    other = ~F.col("group_name").eqNullSafe(F.col("previous.group_name"))
    return (with_run_start(rows, other, ["group_name"], "objectid", "_t").where(F.col("group_name").isNotNull())
            .groupBy("objectid", "group_name", F.col("run_start").alias("started")).agg(F.max("_until").alias("ended")))


def group_stay_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each stay of a ticket with a group: the other tickets the group held meanwhile."""
    stays = group_stays(timeline_of(read_changes(spark, folder), keep_seconds=True)).checkpoint(eager=True)
    found = with_overlaps(stays, "group_name", "objectid", "started", "ended")
    return found.select("objectid", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
                        "group_name", F.col("others").alias("other_tickets"), (F.col("longest") / F.lit(3600.0)).alias("longest_overlap_hours"))


def status_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Every status that can follow a status sooner or later, and the fewest moves it takes."""
    pairs = status_pairs(timeline_of(read_changes(spark, folder), keep_seconds=True))
    return reachable(pairs, "from_status", "to_status", "fewest_moves")


def change_times(changes: DataFrame) -> DataFrame:
    """One row per ticket and second with a change, in the export's own columns, with the status set then.

    Times of several parts of an export can be stacked and reduced again.
    """
    value = F.when((F.lower("fieldname") == "status") & F.col("fieldvalue").isNotNull(), F.struct("change_id", "fieldvalue"))
    return changes.groupBy("objectid", "restime").agg(F.max(value).alias("_v")).select(
        "objectid", "restime", "_v.change_id", F.lit("status").alias("fieldname"), "_v.fieldvalue")


def quiet_spells(changes: DataFrame, limit: int = IDLE_SECONDS, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 entity: str = "objectid") -> DataFrame:
    """(entity, since, until, status): times after which a ticket had no change for more than ``limit`` seconds.

    ``until`` is the next change. The last change of every ticket is returned too, with a NULL
    ``until``: whether it began a quiet spell depends on the present time.
    """
    chunked = with_time_chunks(changes, entity, "restime", chunk_rows).where(F.col("restime").isNotNull())
    value = F.when((F.lower("fieldname") == "status") & F.col("fieldvalue").isNotNull(), F.struct("change_id", "fieldvalue"))
    seconds = chunked.groupBy(entity, "_chunk", "restime").agg(
        F.max(value)["fieldvalue"].alias("status"), F.max("_split").alias("_split"))
    known = carry_forward(seconds, ["status"], entity=entity)
    return known.where(F.col("_next").isNull() | (F.col("_next") - F.col("restime") > limit)).select(
        entity, F.col("restime").alias("since"), F.col("_next").alias("until"), "status")


def joined_spells(parts: DataFrame, limit: int = IDLE_SECONDS) -> DataFrame:
    """Quiet spells of whole histories from those of their consecutive parts.

    ``parts`` has the spells of each part and ``first``, the ticket's first change in that part. A
    part's last change ends where the next part begins, and a status holds until the next one.
    """
    order = Window.partitionBy("objectid").orderBy("since")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = parts.select("objectid", "since", F.coalesce("until", F.lead("first").over(order)).alias("until"),
                         F.last("status", ignorenulls=True).over(upto).alias("status"))
    return whole.where(F.col("until").isNull() | (F.col("until") - F.col("since") > limit))


def idle_alerts(spells: DataFrame, limit: int = IDLE_SECONDS) -> DataFrame:
    """One alert for each quiet spell of an open ticket, as of the latest change of any ticket."""
    now = spells.agg(F.max("since").alias("_now"))
    passed = F.col("until").isNotNull() | (F.col("_now") - F.col("since") > limit)
    return spells.join(F.broadcast(now)).where(passed & ~F.col("status").eqNullSafe(CLOSED)).select(
        "objectid", F.timestamp_seconds("since").alias("idle_since"),
        F.timestamp_seconds(F.col("since") + limit).alias("alert_at"), "status")


def store_daily_tickets(changes: DataFrame, target: str) -> DataFrame:
    """Write one sketch of the tickets changed on each UTC day; days without changes have none."""
    day = F.floor(F.col("restime") / 86400).cast("int").alias("day")
    daily = changes.groupBy(day).agg(F.hll_sketch_agg("objectid", SKETCH_BITS).alias("tickets"))
    return replace_table(daily.where("day is not null"), target)


def active_tickets(daily: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """(day, span_days, tickets_est) from stored daily sketches alone, for every day and span.

    A day's sketch is merged into each range of days that it belongs to.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first is not null").select("last", F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    parts = daily.select("tickets", "day", F.explode(F.array(*map(F.lit, spans))).alias("span_days")).select(
        "tickets", "span_days", F.explode(F.expr("sequence(day, day + span_days - 1)")).alias("day"))
    merged = parts.groupBy("day", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("tickets")).cast("double").alias("_n"))
    return calendar.join(merged, ["day", "span_days"], "left").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"), "span_days",
        F.coalesce("_n", F.lit(0.0)).alias("tickets_est"))


def active_tickets_by_range(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tickets changed in the last 1, 7 and 30 days, for every day of the log."""
    return active_tickets(store_daily_tickets(read_changes(spark, folder), out or job_path(spark, folder, "daily_tickets")))


def ticket_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from opening to first closing, and how many tickets are reopened, by month of opening."""
    rows = timeline_of(read_changes(spark, folder), keep_seconds=True)
    closed = F.col("status") == CLOSED
    # A ticket is reopened if its last row in another status stands after the first closing.
    found = rows.groupBy("objectid").agg(
        F.min("_t").alias("opened"), F.min(F.when(closed, F.col("_t"))).alias("closed"),
        F.max(F.when(~F.coalesce(closed, F.lit(False)), F.col("_t"))).alias("other"))
    found = found.select(F.date_format(F.timestamp_seconds("opened").cast("timestamp"), "yyyy-MM").alias("opened_month"), "closed",
                         (F.col("other") > F.col("closed")).alias("again"),
                         ((F.col("closed") - F.col("opened")) / F.lit(3600.0)).alias("hours")).checkpoint(eager=True)
    counts = found.groupBy("opened_month").agg(F.count(F.lit(1)).alias("tickets"), F.count("closed").alias("closed"),
                                               F.count(F.when(F.col("again"), 1)).alias("reopened"))
    hours = exact_quantiles(found, "opened_month", "hours", [0.5, 0.9], ["median_hours", "p90_hours"]).drop("n")
    return counts.join(hours, "opened_month", "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TICKET_CHANGE_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT objectid, restime, change_id FROM ticket_changes),
f AS (SELECT *, CAST(coalesce(restime - lag(restime) OVER w > 1800, true) AS INTEGER) AS new
      FROM c WINDOW w AS (PARTITION BY objectid ORDER BY restime, change_id)),
b AS (SELECT *, sum(new) OVER (PARTITION BY objectid ORDER BY restime, change_id) AS burst FROM f)
SELECT objectid, to_timestamp(min(restime)) AS started_at, to_timestamp(max(restime)) AS ended_at, count(*) AS changes
FROM b GROUP BY objectid, burst"""

GROUP_STAY_OVERLAPS_SQL = f"""WITH {TIMELINE_CTE},
f AS (SELECT objectid, restime, group_name, restime + coalesce(secs, 0) AS until,
             CAST(lag(group_name) OVER w IS DISTINCT FROM group_name AS INTEGER) AS new
      FROM tl WINDOW w AS (PARTITION BY objectid ORDER BY restime)),
r AS (SELECT *, sum(new) OVER (PARTITION BY objectid ORDER BY restime) AS run FROM f),
s AS (SELECT objectid, group_name, min(restime) AS a, max(until) AS b FROM r WHERE group_name IS NOT NULL
      GROUP BY objectid, group_name, run)
SELECT s.objectid, to_timestamp(s.a) AS started_at, to_timestamp(s.b) AS ended_at, s.group_name,
       count(DISTINCT o.objectid) AS other_tickets,
       coalesce(max(least(s.b, o.b) - greatest(s.a, o.a)) FILTER (WHERE o.objectid IS NOT NULL), 0) / 3600 AS longest_overlap_hours
FROM s LEFT JOIN s o ON s.group_name = o.group_name AND s.objectid <> o.objectid AND least(s.b, o.b) > greatest(s.a, o.a)
GROUP BY s.objectid, s.a, s.b, s.group_name"""

STATUS_REACH_SQL = f"""WITH RECURSIVE {TIMELINE_CTE},
m AS (SELECT status, lag(status) OVER w AS earlier, row_number() OVER w AS n
      FROM tl WINDOW w AS (PARTITION BY objectid ORDER BY restime)),
p AS (SELECT DISTINCT earlier AS a, status AS b FROM m WHERE n > 1 AND status IS DISTINCT FROM earlier),
size AS (SELECT count(*) AS n FROM p),
c AS (SELECT a, b, 1 AS steps FROM p
      UNION SELECT c.a, p.b, steps + 1 FROM c JOIN p ON c.b IS NOT DISTINCT FROM p.a CROSS JOIN size WHERE steps < size.n)
SELECT a AS from_status, b AS to_status, min(steps) AS fewest_moves FROM c GROUP BY a, b"""

IDLE_ALERTS_SQL = f"""WITH {TIMELINE_CTE},
c AS (SELECT DISTINCT objectid, restime FROM ticket_changes),
n AS (SELECT objectid, restime, coalesce(lead(restime) OVER (PARTITION BY objectid ORDER BY restime), max(restime) OVER ()) AS until FROM c)
SELECT n.objectid, to_timestamp(n.restime) AS idle_since, to_timestamp(n.restime + 604800) AS alert_at, tl.status
FROM n ASOF LEFT JOIN tl ON n.objectid = tl.objectid AND n.restime >= tl.restime
WHERE until - n.restime > 604800 AND tl.status IS DISTINCT FROM 'Закрыт'"""

TICKET_RESOLUTION_TIMES_SQL = f"""WITH {TIMELINE_CTE},
o AS (SELECT objectid, min(restime) AS opened, min(restime) FILTER (WHERE status = 'Закрыт') AS closed,
             max(restime) FILTER (WHERE status IS DISTINCT FROM 'Закрыт') AS other FROM tl GROUP BY objectid)
SELECT strftime(make_timestamp(opened * 1000000), '%Y-%m') AS opened_month, count(*) AS tickets, count(closed) AS closed,
       count(*) FILTER (WHERE other > closed) AS reopened,
       quantile_cont((closed - opened) / 3600, 0.5) AS median_hours, quantile_cont((closed - opened) / 3600, 0.9) AS p90_hours
FROM o GROUP BY 1"""
