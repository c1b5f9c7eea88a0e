"""Near-duplicate documents by HyperMinHash sketches over word shingles.

Every distinct shingle set gets one sketch: for each of 128 hash functions the smallest
hash of the set, stored in 16 bits as its count of leading zeros (6 bits) and the 10 bits
that follow the leading one. Each band of four registers is a bucket key; sets that share a
bucket are candidates. The share of equal registers, corrected for registers that agree by
chance, estimates the Jaccard similarity and discards clear misses; what is left is decided
on the full shingle sets.

Groups of any size stay cheap. Equal sets are one node. A bucket first compares its members
with one hub only, the member that shares most buckets with others, which in a family of
copies is the one nearest to all. Where that leaves a family in several parts, members of
different parts are compared with each other in full, in square cells of bounded size that
return one link for each part they join. So no link between different texts is lost, and no
list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.graph import connected_components
from tablewright.llm.words import distinct_shingles, mixed, text_slices
from tablewright.session import checkpoint_root, read_table

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
# The estimate has a standard error of at most 0.045 with 128 registers. Pairs estimated
# this far below the wanted similarity are not compared in full.
ESTIMATE_MARGIN = 0.2
# A hub's family are the members estimated to be at least this near to it. By the triangle
# inequality a member further off than ``APART`` can be linked to others outside the family.
FAMILY = 0.4
APART = 0.65
# Members of a family that one cell compares with as many others.
CELL = 1000

_SEEDS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)
_SKETCH_SCHEMA = "doc_id long, text_key long, n_shingles long, node long, registers binary"


def compressed(minima: np.ndarray) -> np.ndarray:
    """32-bit hash minima as 16-bit registers: leading zeros, then the mantissa."""
    length = np.frexp(minima.astype(np.float64))[1].astype(np.uint32)  # 0 for a minimum of 0
    aligned = (minima.astype(np.uint64) << np.uint64(MANTISSA_BITS)) >> np.maximum(length, 1).astype(np.uint64) - np.uint64(1)
    return (((32 - length) << MANTISSA_BITS) | (aligned.astype(np.uint32) & (2 ** MANTISSA_BITS - 1))).astype(np.uint16)


def sketch(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set; ``starts`` says where each set begins."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), REGISTERS), np.uint16)
    for j in range(REGISTERS):
        hashed = low * (_SEEDS[2 * j] | np.uint32(1)) + _SEEDS[2 * j + 1]
        out[:, j] = compressed(np.minimum.reduceat(hashed, starts))
    return out


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of sizes n and m agree by chance."""
    zeros = np.arange(33)
    def share(size):
        return (1 - 2.0 ** -(zeros + 1)) ** size[:, None] - np.where(zeros > 0, 1 - 2.0 ** -zeros, 0) ** size[:, None]
    return (share(n) * share(m)).sum(axis=1) / 2 ** MANTISSA_BITS


def estimate_jaccard(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    by_chance = chance_agreement(n, m)
    return np.clip(((a == b).mean(axis=1) - by_chance) / (1 - by_chance), 0, 1)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                shingles, ends = distinct_shingles(data, offsets, size)
                counts = np.diff(ends)
                full = np.flatnonzero(counts)
                node = np.zeros(len(counts), np.uint64)
                registers = np.full(len(counts), None, object)
                if len(full):
                    starts = ends[full]
                    node[full] = mixed(np.add.reduceat(mixed(shingles), starts) + counts[full].astype(np.uint64))
                    for i, row in zip(full.tolist(), sketch(shingles, starts)):
                        registers[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(counts, pa.int64()),
                     pa.array(node.view(np.int64), mask=counts == 0), pa.array(registers, pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "node", "registers"])
    return run


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(estimate_jaccard(a, b, n, m))],
                                             ["a", "b", "estimate"])


def _linked(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pairs are worked through in slices small on both sides, with the sets of one slice in memory.
            for part, _, _ in text_slices(batch, "text_a"):
                for rows, data, offsets in text_slices(part, "text_b"):
                    (x, x_ends), (y, y_ends) = (distinct_shingles(*texts, size) for texts in (
                        next(text_slices(rows, "text_a"))[1:], (data, offsets)))
                    keep = []
                    for i in range(rows.num_rows):
                        a, b = x[x_ends[i]:x_ends[i + 1]], y[y_ends[i]:y_ends[i + 1]]
                        both = len(np.intersect1d(a, b, assume_unique=True))
                        keep.append(100 * both >= percent * (len(a) + len(b) - both))
                    yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links_between_parts(size: int, percent: int):
    """For a cell of a family: links (a, b) that join different parts, one for each text and part."""
    def run(rows: pa.Table) -> pa.Table:
        node, part = rows.column("node").to_numpy(), rows.column("part").to_numpy()
        parts, sizes = np.unique(part, return_counts=True)
        found: list[tuple[int, int]] = []
        if len(parts) > 1:
            sets = [shingles[i:j] for batch in rows.combine_chunks().to_batches() for _, data, offsets in text_slices(batch)
                    for shingles, ends in [distinct_shingles(data, offsets, size)]
                    for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
            lengths = np.array([len(x) for x in sets])
            starts = np.cumsum(lengths) - lengths
            words, number = np.unique(np.concatenate(sets), return_inverse=True)
            # The largest part is only compared with the others.
            for x in np.flatnonzero(part != parts[np.argmax(sizes)]).tolist():
                own = np.zeros(len(words), np.int32)
                own[number[starts[x]:starts[x] + lengths[x]]] = 1
                both = np.add.reduceat(own[number], starts)
                linked = np.flatnonzero((100 * both >= percent * (lengths + lengths[x] - both)) & (part != part[x]))
                found += [(int(node[x]), int(node[linked[i]])) for i in np.unique(part[linked], return_index=True)[1]]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: doc_id, text_key (xxhash64 of the text), n_shingles,
    group (an opaque key shared by all linked documents) and component_id (the smallest
    doc_id of the group). Documents without a word have a NULL group and stay alone.
    Repeated rows fall into one group; a NULL doc_id is never chosen as component_id unless
    the group has no other. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = texts.mapInArrow(_sketches(size), _SKETCH_SCHEMA).checkpoint()
    nodes = (sketches.where("node is not null").groupBy("node")
             .agg(F.min("n_shingles").alias("n"), F.min("registers").alias("registers"),
                  F.min("text_key").alias("text_key")))
    band = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1))).alias("band")
    keys = nodes.select("node", "registers", band).select(
        "node", F.xxhash64("band", F.expr(f"substring(registers, band * {2 * BAND} + 1, {2 * BAND})")).alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = keys.join(sizes, "bucket").checkpoint()

    known = nodes.join(shared.select("node").distinct(), "node", "left_semi").checkpoint()
    wanted = known.select("node", "text_key")
    bodies = (texts.join(wanted, "text_key").groupBy("node").agg(F.min("text").alias("text"))).checkpoint()

    central = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = (shared.join(central, "node").groupBy("bucket")
            .agg(F.max(F.struct("weight", "node"))["node"].alias("hub")))
    to_hub = shared.join(hubs, "bucket").where("node <> hub").select("bucket", F.col("node").alias("a"), F.col("hub").alias("b"))
    pairs = to_hub.select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(known.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                        F.col("registers").alias(f"registers_{side}")), side)
    near = pairs.mapInArrow(_estimated, "a long, b long, estimate double").checkpoint()
    likely = near.where(F.col("estimate") >= percent / 100 - ESTIMATE_MARGIN)
    for side in "ab":
        likely = likely.join(bodies.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    links = likely.mapInArrow(_linked(size, percent), "a long, b long").checkpoint()

    parts = connected_components(links).select("node", F.col("component").alias("part"))
    families = connected_components(near.where(F.col("estimate") >= FAMILY)).select("node", F.col("component").alias("family"))
    far = to_hub.join(near.where(F.col("estimate") < APART), ["a", "b"]).select(F.col("a").alias("node"), F.col("bucket").alias("family"))
    members = families.union(far).join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")).checkpoint()
    split = (members.groupBy("family").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("count"))
             .where("low <> high").select("family", F.ceil(F.col("count") / CELL).cast("int").alias("side")))
    column = F.pmod(F.xxhash64("node"), F.col("side")).cast("int")
    cells = (members.join(split, "family").withColumn("i", column)
             .withColumn("j", F.explode(F.expr("sequence(0, side - 1)")))
             .select("family", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"), "node", "part"))
    across = (cells.join(bodies, "node").groupBy("family", "i", "j")
              .applyInArrow(_links_between_parts(size, percent), "a long, b long"))
    groups = connected_components(links.union(across))

    labelled = sketches.drop("registers").join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    lowest = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "group", "left").select(
        "doc_id", "text_key", "n_shingles", "group",
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Of repeated rows one stays. Documents without a word all stay.
    """
    groups = near_duplicate_groups(docs, size, percent)
    chosen = (groups.where("group is not null").groupBy("group")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
              .select("row.doc_id", "row.text_key"))
    kept = chosen.union(groups.where("group is null").select("doc_id", "text_key").distinct())
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    here = keyed.join(kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_kept")),
                      F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_kept")), "left_semi")
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    once = F.when(wordless, F.monotonically_increasing_id())
    return here.withColumn("_once", once).dropDuplicates(["doc_id", "_key", "_once"]).drop("_key", "_once")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies, on sets of four-word shingles, and which one stays."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), size=4)
    return groups.select("doc_id", "n_shingles", "component_id",
                         (F.col("doc_id") == F.col("component_id")).alias("kept"))
