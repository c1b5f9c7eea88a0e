"""Cheapest repairs that turn broken chats into an optional system turn and user-assistant pairs.

Every turn is first reduced to one letter for its role and fault, and every conversation to the
word of its letters. Different words are few, and their endings fewer: sorted from the end, words
share the nodes of their common endings. Each node holds, for every state of the role grammar, the
least cost from there to the end and the edit that begins it, computed once for all conversations
that end alike. A conversation's edits are then read off along its own nodes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
ADJACENT_ROLES = ["su", "ua", "au"]

# Edits and what they cost. A turn whose text breaks off costs CUT_OFF more unless it is deleted.
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3

# States of the grammar (s?(ua)+)?, by the last role put out, and the role that may come next;
# before the first turn a system turn may come too.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Letters: role initials, in upper case if the text breaks off; OTHER for any other role; MUST_GO
# for a turn that can only be deleted.
OTHER, MUST_GO = "o", "x"

Node = tuple[tuple[int, str], ...]  # by state: cost to the end, and the first edit
END: Node = ((0, ""), (2 * COSTS[INSERT], INSERT), (COSTS[INSERT], INSERT), (0, ""))


def kept_state(state: int, letter: str) -> int | None:
    """The state after keeping a turn, or None where its role may not stand."""
    if letter.lower() == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if letter.lower() == ROLES[NEXT[state]][0] else None


def node_before(letter: str, after: Node) -> Node:
    """The node of an ending that is one turn longer. Of equally cheap edits the first letter wins."""
    own = []
    for state in range(4):
        options = [(COSTS[DELETE] + after[state][0], DELETE)]
        if letter != MUST_GO:
            cut_off = CUT_OFF * letter.isupper()
            options.append((COSTS[REROLE] + cut_off + after[NEXT[state]][0], REROLE))
            kept = kept_state(state, letter)
            if kept is not None:
                options.append((COSTS[KEEP] + cut_off + after[kept][0], KEEP))
        own.append(min(options))
    node = {state: min(own[state], (COSTS[INSERT] + own[NEXT[state]][0], INSERT)) for state in (USER, ASSISTANT)}
    first = {state: min(own[state], (COSTS[INSERT] + node[USER][0], INSERT)) for state in (START, SYSTEM)}
    return first[START], first[SYSTEM], node[USER], node[ASSISTANT]


def edits(word: str, nodes: list[Node]) -> str:
    """The cheapest edits of a word; ``nodes[k]`` is the node of its last k letters."""
    found, state, left = [], START, len(word)
    while edit := nodes[left][state][1]:
        found.append(edit)
        if edit != DELETE:
            state = kept_state(state, word[-left]) if edit == KEEP else NEXT[state]
        left -= edit != INSERT
    return "".join(found)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of words that come sorted from the end: only the last word's nodes are kept."""
    last, nodes = "", [END]
    for batch in batches:
        costs, audits = [], []
        for word in batch.column("word").to_pylist():
            backward = word[::-1]
            shared = len(os.path.commonprefix([last, backward]))
            del nodes[shared + 1:]
            for letter in backward[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            last = backward
            costs.append(nodes[-1][START][0])
            audits.append(edits(word, nodes))
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["word", "cost", "audit"])


def examined(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` in order, each with its place, fault and letter.

    ``fault`` is the first that applies: blank (no sign but white space), duplicate (role and text
    stood earlier in the conversation), truncated (the last sign ends no sentence), or NULL. Turns
    stand by turn number, those without one first; turns of one number by role and text. NULL
    roles and texts count as one space.
    """
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    # Dealt out by hand, so that a conversation stays in one task up to the end of the repair.
    placed = turns.repartition("conv_id").select(
        "*", initial.alias("initial"), F.row_number().over(order).alias("place"),
        F.lag("turn").over(order).alias("turn_before"), F.lag(initial).over(order).alias("initial_before"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last_sign = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (F.when(last_sign == "", "blank").when(F.col("seen"), "duplicate")
             .when(~last_sign.isin(".", "!", "?"), "truncated"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    return placed.withColumn("seen", seen).withColumn("fault", fault).withColumn("letter", F.when(
        F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)).drop("seen")


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``examined`` turns: its faults, and the cheapest edits.

    gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles may
    not follow each other), cost, and audit: K(eep), R(erole), D(elete) and I(nsert) in order.
    """
    def count(condition):
        return F.count(F.when(condition, 1))

    pair = F.concat("initial_before", "initial")
    numbers = count(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    letters = F.sort_array(F.collect_list(F.struct("place", "letter")))["letter"]
    found = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - numbers, F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(~pair.isin(ADJACENT_ROLES)).alias("illegal"), F.array_join(letters, "").alias("word"))
    words = found.select("word").distinct()
    from_end = F.reverse("word")
    audits = words.repartitionByRange(from_end).sortWithinPartitions(from_end).mapInArrow(
        _audited, "word string, cost long, audit string")
    return found.join(audits, "word").drop("word")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits, which come with each conversation's first turn."""
    conversation, audit, at, state = None, "", 0, START
    names = ["conv_id", "turn", "role", "text", "edit"]

    def inserted():
        nonlocal at, state
        while audit[at:at + 1] == INSERT:
            at, state = at + 1, NEXT[state]
            yield conversation, None, ROLES[state], "", INSERT

    def run(rows):
        nonlocal conversation, audit, at, state
        for conv_id, place, turn, role, text, letter, edits_here in rows:
            if place == 1:
                yield from inserted()
                conversation, audit, at, state = conv_id, edits_here, 0, START
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != DELETE:
                state = kept_state(state, letter) if edit == KEEP else NEXT[state]
                yield conv_id, turn, role if edit == KEEP else ROLES[state], text, edit

    def table(rows, kind):
        columns = list(zip(*rows)) or [()] * 5
        types = [kind.field("conv_id").type, kind.field("turn").type, pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    batch = None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield table(list(run(zip(*[c.to_pylist() for c in part.columns]))), batch.schema)
    if batch is not None:
        yield table(list(inserted()), batch.schema)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn, role, text and the edit that each turn comes from.

    ``turns`` and ``found`` are what ``examined`` and ``repairs`` return. An inserted turn has an
    empty text and no number. The turns of a conversation stand in order in one partition; they
    stream through it, so a conversation may be longer than memory.
    """
    audits = found.select(F.col("conv_id").alias("_id"), "audit")
    first = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("place") == 1)
    kinds = {field.name: field.dataType.simpleString() for field in turns.schema}
    return (turns.join(audits, first, "left").select("conv_id", "place", "turn", "role", "text", "letter", "audit")
            .sortWithinPartitions("conv_id", "place")
            .mapInArrow(_repaired, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, edit string"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, conversation, batch = None, None, None

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], batch.schema.field("conv_id").type),
                                           pa.array([h for _, h in rows], pa.string())], ["conv_id", "sha256"])
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
            if digest is None or conv_id != conversation:
                if digest is not None:
                    done.append((conversation, digest.hexdigest()))
                digest, conversation = hashlib.sha256(), conv_id
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield table(done)
    if digest is not None:
        yield table([(conversation, digest.hexdigest())])


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, for turns as ``repaired_turns`` returns them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_hashed, f"conv_id {kind}, sha256 string")


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the hash of the repaired text of every conversation.

    ``ids`` (conv_id) may name conversations without a turn left; they get zeros, no edits and the
    hash of an empty text. An empty table gives an empty report.
    """
    checkpoint_root(conversations.sparkSession)
    turns = examined(conversations)
    found = repairs(turns).checkpoint()
    hashes = conversation_hashes(repaired_turns(turns, found)).withColumnRenamed("conv_id", "_id")
    report = found.join(hashes, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    if ids is not None:
        wanted = ids.select(F.col("conv_id").alias("_id")).distinct()
        report = wanted.join(report, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("conv_id").withColumnRenamed("_id", "conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
