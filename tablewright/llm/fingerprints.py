"""Document fingerprints that follow edit distance: Order MinHash over word k-mers.

Each k-mer of a text is numbered by occurrence, so repeats count. The numbered k-mers are
dealt into slots by hash and each slot keeps its smallest; two slots form a tuple, hashed in
the order in which their k-mers stand in the text. Short texts leave slots empty: a tuple then
takes the next two filled slots, so that it has an order too. Texts share a tuple only if they share
both k-mers in the same order, so moved passages lower the likeness as edits do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablewright.session import read_table

WORDS_PER_KMER = 3
TUPLES = 64
# Signs of scripts written without spaces: each counts as a word.
_SIGN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
_NO_ID = -2 ** 63  # in place of a NULL doc_id
_PLACE_BITS = 30  # a string of at most 2 GiB has fewer words
_HASH_BITS = 26
_SLOT_AT = _PLACE_BITS + _HASH_BITS


def fingerprints(texts: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Fingerprints of text columns: ``columns`` maps each to the name of its fingerprint.

    ``keys`` must name each row; partition the input by some of them to avoid a shuffle. A
    fingerprint is an array of ``TUPLES`` integers. Rows without a word in any of the texts are absent.
    """
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("_part"), F.col(c).alias("text")) for i, c in enumerate(columns)]))
    text = F.col("_one.text")
    apart = F.when(text.rlike(_SIGN), F.regexp_replace(text, _SIGN, " $0 ")).otherwise(text)
    words = F.filter(F.split(apart, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # A text with fewer words than a k-mer still has one for each word.
    rows = (texts.select(*keys, each.alias("_one")).select(*keys, "_one._part", words.alias("_words"))
            .select(*keys, "_part", F.transform("_words", lambda w, place: F.xxhash64(
                w, *[F.get("_words", place + i) for i in range(1, WORDS_PER_KMER)])).alias("_kmers"))
            # The outer form, as Spark would otherwise repeat the whole expression in a filter.
            .select(*keys, "_part", F.posexplode_outer("_kmers").alias("_place", "_kmer")).where("_kmer is not null"))
    repeat = F.row_number().over(Window.partitionBy(*keys, "_part", "_kmer").orderBy("_place"))
    numbered = rows.withColumn("_hash", F.xxhash64("_kmer", repeat))
    slot = F.pmod("_hash", F.lit(2 * TUPLES))
    # Slot, hash and place in one number: the smallest in a slot has the smallest hash.
    ranked = (F.shiftleft(slot, _SLOT_AT).bitwiseOR(F.shiftleft(F.shiftrightunsigned("_hash", 64 - _HASH_BITS), _PLACE_BITS))
              .bitwiseOR(F.col("_place").cast("long")))
    least = (numbered.select(*keys, "_part", slot.alias("_slot"), ranked.alias("_ranked"))
             .groupBy(*keys, "_part", F.shiftright("_slot", 1).cast("int").alias("_number"))
             .agg(F.min(F.when(F.col("_slot") % 2 == 0, F.col("_ranked"))).alias("_a"),
                  F.min(F.when(F.col("_slot") % 2 == 1, F.col("_ranked"))).alias("_b"), F.max("_ranked").alias("_last")))
    by_text = least.groupBy(*keys).agg(*[
        c for i in range(len(columns)) for c in (
            F.sort_array(F.concat(*[F.collect_list(F.when(F.col("_part") == i, F.col(x))) for x in ("_a", "_b")])).alias(f"_slots{i}"),
            F.max(F.when(F.col("_part") == i, F.col("_last"))).alias(f"_last{i}"))])
    # All k-mers of a very short text can share a slot: its largest is then the second.
    filled = by_text.select(*keys, *[
        F.when(F.size(f"_slots{i}") == 1, F.array_distinct(F.array(F.get(f"_slots{i}", F.lit(0)), f"_last{i}")))
        .otherwise(F.col(f"_slots{i}")).alias(f"_slots{i}") for i in range(len(columns))])
    hashed = filled.select(*keys, *[c for i in range(len(columns)) for c in (
        F.col(f"_slots{i}"), _pairs(F.col(f"_slots{i}")).alias(f"_pairs{i}"))])
    return hashed.select(*keys, *[
        _in_tuples(F.col(f"_slots{i}"), F.col(f"_pairs{i}")).alias(name) for i, name in enumerate(columns.values())])


def _pairs(slots: Column) -> Column:
    """For each filled slot the hash of its k-mer and that of the next filled slot, in the order of the text."""
    place = F.lit(2 ** _PLACE_BITS - 1)

    def pair(a: Column, at: Column) -> Column:
        b = F.get(slots, (at + 1) % F.size(slots))
        return F.hash(a.bitwiseAND(place) <= b.bitwiseAND(place), F.shiftright(a, _PLACE_BITS), F.shiftright(b, _PLACE_BITS))

    return F.transform(slots, pair)


def _in_tuples(slots: Column, pairs: Column) -> Column:
    """For each tuple the pair that starts at its first slot or the next filled one; after the last, the first pair."""
    def number(at: Column) -> Column:
        return F.coalesce(F.shiftright(F.get(slots, at), _SLOT_AT + 1), F.lit(-1)).cast("int")

    reached = F.transform(pairs, lambda pair, at: F.array_repeat(pair, number(at) - number(at - 1)))
    rest = F.array_repeat(F.get(pairs, F.lit(0)), TUPLES - 1 - number(F.size(slots) - 1))
    return F.when(F.size(slots) > 0, F.concat(F.flatten(reached), rest))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples: 1 for equal texts, 0 if only one has words."""
    none = F.array().cast("array<int>")
    pairs = F.arrays_zip(F.coalesce(a, none).alias("a"), F.coalesce(b, none).alias("b"))
    filled = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(filled > 0, equal / filled).otherwise(1.0)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex, eight digits a tuple."""
    digits = F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def _cuts_up_to(at: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``at``, from comparisons with about twice their square root."""
    stride = max(1, math.isqrt(len(cuts)))

    def count(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut <= at))

    every, coarse = F.lit(cuts).cast("array<long>"), F.lit(cuts[stride - 1::stride]).cast("array<long>")
    whole = count(coarse) * stride
    return whole + count(F.slice(every, whole + 1, F.lit(stride)))


def with_next_row(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, row, guest, doc_id, text, next_text): documents in ascending doc_id with the one that follows.

    Neighbouring ids share a block, and each block ends with a guest: the first document of
    the next block (of the first, after the last), so that every document finds its
    successor inside its own block. A NULL id comes first; equal ids follow their texts.
    """
    # ``at`` stands for doc_id throughout, so that all uses of the rows share one shuffle.
    ordered = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_NO_ID)).alias("at"))
    cuts = ordered.select(F.percentile_approx("at", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks)).first()[0]
    placed = ordered.withColumn("block", _cuts_up_to(F.col("at"), sorted(set(cuts or []))))
    # One row per block from here: at most ``blocks`` of them.
    heads = placed.groupBy("block").agg(F.min("at").alias("at"))
    order = Window.orderBy("block")
    hosts = heads.select("at", F.coalesce(F.lag("block").over(order), F.max("block").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("host"))
    guests = (ordered.join(F.broadcast(hosts), "at").groupBy("host", "at")
              .agg(F.min("text").alias("text"))
              .select("text", "at", F.coalesce("host", F.lit(0)).alias("block"), F.lit(True).alias("guest")))
    together = placed.withColumn("guest", F.lit(False)).unionByName(guests).repartition(blocks, "block")
    turn = Window.partitionBy("block").orderBy("guest", "at", "text")
    return together.select("block", F.row_number().over(turn).alias("row"), "guest",
                           F.nullif("at", F.lit(_NO_ID)).alias("doc_id"), "text", F.lead("text").over(turn).alias("next_text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter is the next document's start."""
    # Each text becomes one row per word inside its task; more, smaller tasks keep that in memory.
    blocks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_row(read_table(spark, folder, "documents"), blocks)
    chars = F.length("text")
    quarter = F.floor(chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - quarter),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    rows = rows.withColumn("edited", edited)
    found = fingerprints(rows, ["block", "row"], {"text": "own", "edited": "changed"})
    facts = rows.select("block", "row", "guest", "doc_id", chars.cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    turn = Window.partitionBy("block").orderBy("row")
    return (facts.join(found, ["block", "row"], "left").withColumn("following", F.lead("own").over(turn))
            .where("not guest")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
