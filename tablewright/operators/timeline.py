"""Field-change logs -> per-entity state timelines, histories and time-in-state figures.

A change log holds one row per (entity, time, field, value). The timeline keeps the
tracked fields, reduces them to one row per (entity, second), and carries each field's
latest value forward within the entity, with the hours until the entity's next change.

Scale: an entity may hold a large share of all rows (one ticket can carry a tenth of
the log or more). Entities with more than ``chunk_rows`` rows are cut into chunks of
about that many rows; every per-entity ordered computation runs on (entity, chunk)
partitions, and a per-chunk summary of the cut entities carries the next change time and
the last known values across chunk borders. Other entities form one chunk.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root

DEFAULT_CHUNK_ROWS = 1_000_000
BROADCAST_ROWS = 100_000


def _sized(small: DataFrame) -> DataFrame:
    """Broadcast a materialized table of up to ``BROADCAST_ROWS`` rows; leave a longer one to the planner."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def with_time_chunks(df: DataFrame, entity: str, time: str, chunk_rows: int) -> DataFrame:
    """Add ``_chunk`` (rising with time inside each entity) and ``_split`` (the entity is cut).

    An entity with more than ``chunk_rows`` rows is cut after about every ``chunk_rows`` rows,
    so a burst gives many short chunks; only rows of one second stay together. Every other
    entity is chunk 0. ``time`` is in epoch seconds.
    """
    checkpoint_root(df.sparkSession)
    busy = (df.groupBy(entity).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows)
            .select(entity).checkpoint(eager=True))
    if busy.isEmpty():
        return df.withColumns({"_chunk": F.lit(0).cast("long"), "_split": F.lit(False)})
    day = F.floor(F.col(time) / 86400)
    seconds = (df.join(_sized(busy), entity, "left_semi").where(F.col(time).isNotNull())
               .groupBy(entity, time).agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", day))
    # Rows before a second: those of earlier days, plus those earlier on its day. A day has at
    # most 86,400 seconds, so no window holds more than that or the days of one entity.
    earlier_days = Window.partitionBy(entity).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_seconds = Window.partitionBy(entity, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy(entity, "_day").agg(F.sum("_n").alias("_n")).select(
        entity, "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.coalesce("_today", F.lit(0))
    cuts = (seconds.withColumn("_today", F.sum("_n").over(earlier_seconds)).join(days, [entity, "_day"])
            .groupBy(entity, "_day", F.floor(rank / chunk_rows).alias("chunk")).agg(F.min(time).alias("start"))
            .groupBy(entity, "_day").agg(F.collect_list(F.struct("chunk", "start")).alias("_cuts"))
            .checkpoint(eager=True))
    begun = F.filter("_cuts", lambda c: c["start"] <= F.col(time))
    chunk = F.array_max(F.transform(begun, lambda c: c["chunk"]))
    return (df.withColumn("_day", day).join(_sized(cuts), [entity, "_day"], "left")
            .withColumn("_chunk", F.coalesce(chunk, F.lit(0)).cast("long"))
            .withColumn("_split", F.col("_cuts").isNotNull()).drop("_day", "_cuts"))


def per_second_values(log: DataFrame, fields: Mapping[str, str], *, entity: str = "objectid",
                      time: str = "restime", field: str = "fieldname",
                      value: str = "fieldvalue", tiebreak: str = "change_id",
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per (entity, second) among rows of the tracked fields.

    ``fields`` maps output column -> field name; names are matched ignoring case but
    not white space. At one second a field's value is its non-NULL value with the
    highest ``tiebreak``; a field without one is NULL. Rows repeated with the same
    tiebreak (re-exports) do not change the result, so no separate de-duplication
    pass is needed. Output columns: entity, ``_chunk``, time, the field columns and,
    per field, ``_set_<col>`` (1 if the second itself sets the field).
    """
    names = {out: name.lower() for out, name in fields.items()}
    key = F.lower(F.col(field))
    tracked = (log.select(entity, time, tiebreak, key.alias("_field"), value)
               .where(F.col("_field").isin(list(set(names.values())))))
    kept = (with_time_chunks(tracked, entity, time, chunk_rows)
            # Stated here so that every branch below reads the same filtered input and
            # the (entity, chunk) shuffle is computed once and reused.
            .where(F.col(entity).isNotNull() & F.col(time).isNotNull())
            # One exchange for everything below: the aggregate, the windows and the
            # chunk summary all reuse (entity, chunk) hash partitioning.
            .repartition(entity, "_chunk"))
    aggs = []
    for out, name in names.items():
        pick = F.when((F.col("_field") == name) & F.col(value).isNotNull(),
                      F.struct(F.col(tiebreak), F.col(value)))
        aggs.append(F.max(pick)[value].alias(out))
    per_second = kept.groupBy(entity, "_chunk", time).agg(*aggs, F.max("_split").alias("_split"))
    for out in names:
        per_second = per_second.withColumn(f"_set_{out}", F.col(out).isNotNull().cast("int"))
    return per_second


def carry_forward(per_second: DataFrame, cols: list[str], *, entity: str = "objectid",
                  time: str = "restime") -> DataFrame:
    """Add ``_next`` (the entity's next time) and fill ``cols`` forward within the entity.

    Works on (entity, ``_chunk``) partitions: a window per chunk does the local work
    and a per-chunk summary supplies the values from earlier chunks and the first
    time of the following chunk.
    """
    w = Window.partitionBy(entity, "_chunk").orderBy(time)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = per_second.withColumn("_next_local", F.lead(time).over(w))
    for c in cols:
        local = local.withColumn(f"_fill_{c}", F.last(c, ignorenulls=True).over(upto))

    summary_aggs = [F.min(time).alias("_first")]
    for c in cols:
        summary_aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(time), F.col(c))))[c].alias(f"_last_{c}"))
    # Only cut entities need values from neighbouring chunks.
    summary = per_second.where(F.col("_split")).groupBy(entity, "_chunk").agg(*summary_aggs)
    ws = Window.partitionBy(entity).orderBy("_chunk")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        entity, "_chunk", F.lead("_first").over(ws).alias("_next_chunk"),
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])

    joined = local.join(carry, [entity, "_chunk"], "left")
    out = joined.withColumn("_next", F.coalesce("_next_local", "_next_chunk"))
    for c in cols:
        out = out.withColumn(c, F.coalesce(f"_fill_{c}", f"_carry_{c}"))
    return out.drop("_next_local", "_next_chunk",
                    *[f"_fill_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def state_timeline(log: DataFrame, fields: Mapping[str, str] | None = None, *,
                   flag_field: str = "group_name", initial: str | None = None,
                   entity: str = "objectid", time: str = "restime", field: str = "fieldname",
                   value: str = "fieldvalue", tiebreak: str = "change_id",
                   chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   keep_seconds: bool = False, carry_in: DataFrame | None = None) -> DataFrame:
    """Per-entity state timeline of a field-change log.

    Output: entity, time as a UTC timestamp, ``hours`` to the entity's next row (NULL
    on its last), one column per tracked field carried forward within the entity
    (NULL, or ``initial`` when given, before the first value), and ``assigned``:
    1 if the row itself sets ``flag_field``. With ``keep_seconds`` the internal
    epoch-second columns ``_t`` and ``_secs`` (seconds to the next row) are kept,
    which lets aggregates sum durations exactly. ``carry_in`` (entity plus the field
    columns) supplies values known from before the log's first row, for recomputing a
    timeline from some point on.
    """
    fields = dict(fields or {"status": "status", "group_name": "gname2"})
    cols = list(fields)
    per_second = per_second_values(log, fields, entity=entity, time=time, field=field,
                                   value=value, tiebreak=tiebreak, chunk_rows=chunk_rows)
    filled = carry_forward(per_second, cols, entity=entity, time=time)
    if carry_in is not None:
        known = carry_in.select(entity, *[F.col(c).alias(f"_in_{c}") for c in cols])
        filled = filled.join(known, entity, "left")
        for c in cols:
            filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_in_{c}")))
    secs = (F.col("_next") - F.col(time))
    select = [F.col(entity), F.timestamp_seconds(F.col(time)).alias(time),
              (secs.cast("double") / F.lit(3600.0)).alias("hours")]
    for c in cols:
        select.append(F.coalesce(F.col(c), F.lit(initial)).alias(c) if initial is not None
                      else F.col(c))
    select.append(F.col(f"_set_{flag_field}").alias("assigned"))
    if keep_seconds:
        select += [F.col(time).alias("_t"), secs.alias("_secs"), F.col("_chunk")]
    return filled.select(*select)


def time_in_state(timeline: DataFrame, state: str, *, entity: str = "objectid",
                  seconds: str = "_secs") -> DataFrame:
    """Mean hours per state: total hours in the state / distinct entities that had it.

    Not ``avg(hours)``: an entity with two spells counts once. 0 when every duration
    in the state is open (NULL). Two partial aggregations: per (state, entity), then
    per state, so a hot entity never reaches one task with all its rows.
    """
    per_entity = timeline.groupBy(state, entity).agg(F.sum(seconds).alias("_s"))
    per_state = per_entity.groupBy(state).agg(F.count(F.lit(1)).alias("tickets"),
                                              F.sum("_s").alias("_total"))
    mean = F.coalesce(F.col("_total").cast("double") / F.lit(3600.0) / F.col("tickets"), F.lit(0.0))
    return per_state.select(state, "tickets", mean.alias("mean_hours"))


def history_text(timeline: DataFrame, line: Column, *, entity: str = "objectid",
                 order: str = "_t", chunk: str = "_chunk", sep: str = "\n") -> DataFrame:
    """Join each entity's lines in time order into one text; NULL lines are left out.

    Two-level: lines are first joined per (entity, chunk), then the chunk texts per
    entity, so the work for a hot entity is spread over many tasks and only the final
    concatenation of its chunk pieces happens in one place. An entity whose lines are
    all NULL gets NULL. Nothing is truncated.
    """
    piece_items = F.collect_list(F.when(line.isNotNull(), F.struct(F.col(order), line.alias("_line"))))
    pieces = (timeline.groupBy(entity, chunk).agg(F.sort_array(piece_items).alias("_ls"))
              .select(entity, chunk,
                      F.when(F.size("_ls") > 0, F.array_join(F.col("_ls._line"), sep)).alias("_piece")))
    text_items = F.collect_list(F.when(F.col("_piece").isNotNull(), F.struct(chunk, "_piece")))
    return (pieces.groupBy(entity).agg(F.sort_array(text_items).alias("_ps"))
            .select(entity, F.when(F.size("_ps") > 0, F.array_join(F.col("_ps._piece"), sep))
                    .alias("history")))
