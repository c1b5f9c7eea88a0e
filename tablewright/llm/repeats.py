"""Removal of byte strings that an earlier document already has, by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere in a
document with a smaller doc_id. Sorting every suffix of a corpus would move it many times
over, so suffixes are first thinned out without losing any match:

1. Every window of ``LENGTH`` bytes has an anchor: its 16-byte gram with the smallest hash.
   Equal windows have equal anchors, and about one position in seventeen is an anchor.
2. Only anchors whose gram occurs in several documents can belong to a match.
3. The windows of those anchors meet by gram. Their suffixes are put in order by deep-shallow
   sorting: multikey sorting to a shallow depth, then blind tries for the groups that still
   agree. Equal windows end up in one leaf, and all but its earliest document lose them.

Between these steps documents are handled in blocks of some megabytes, and anchors travel
packed, one row for each block and bucket, not one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import mixed, powers, text_slices
from tablewright.session import read_table

LENGTH = 50
GRAM = 16
_REACH = LENGTH - GRAM + 1
_PLACE = np.uint64(2 ** 31 - 1)  # of a byte in its slice: no text is longer
SLICE_BYTES = 1 << 20
_NEVER = np.uint64(2 ** 64 - 1)
SHALLOW = (0, 8)  # offsets of the 8-byte keys of the first sorting phase
DEEP = (16, 24, 32, 40, LENGTH - 8)
# Contexts (of at most 84 bytes and 35 windows) whose suffixes a task sorts at a time.
CONTEXTS_AT_ONCE = 20_000

# What travels between the steps, packed. ``row`` numbers the texts of a block.
_GRAM = np.dtype([("doc", "i8"), ("block", "i4"), ("at", "i4"), ("gram", "u4")])
_ANCHOR = np.dtype([("doc", "i8"), ("at", "i4")])
_CONTEXT = np.dtype([("doc", "i8"), ("row", "i4"), ("at", "i4"), ("size", "u1"), ("anchor", "u1")])
_SPAN = np.dtype([("row", "i4"), ("start", "i4"), ("stop", "i4")])


def compressed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    rows = np.empty(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        rows[name] = values
    return rows


def to_blob(rows: np.ndarray) -> bytes:
    """Rows as compressed byte planes: all first bytes, all second bytes and so on."""
    return compressed(rows.view(np.uint8).reshape(len(rows), rows.itemsize).T.tobytes())


def from_blobs(blobs: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(expanded(blob), np.uint8).reshape(kind.itemsize, -1).T for blob in blobs]
    return np.concatenate([np.zeros(0, kind), *(np.ascontiguousarray(part).view(kind)[:, 0] for part in parts)])


def dealt(rows: np.ndarray, target: np.ndarray, name: str) -> pa.RecordBatch:
    """One record (target, payload) for each value of ``target``."""
    order = np.argsort(target, kind="stable")
    used, starts = np.unique(target[order], return_index=True)
    blobs = [to_blob(rows[part]) for part in np.split(order, starts[1:])] if len(used) else []
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blobs, pa.binary())], [name, "payload"])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, gram, first, last) of every anchor: its byte, gram hash, and the windows it stands for."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashed, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashed = hashed[:-width] * powers(width + 1)[0][width] + hashed[width:]
        width *= 2
    hashed = mixed(hashed)
    keys = hashed & ~_PLACE | np.arange(len(hashed), dtype=np.uint64)
    lowest, width = keys, 1
    while 2 * width <= _REACH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(lowest) - (_REACH - width)], lowest[_REACH - width:])
    windows = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= ends[:len(lowest)])
    place = (lowest[windows] & _PLACE).astype(np.int64)
    turns = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))[:len(place)]
    return place[turns], hashed[place[turns]], windows[turns], windows[np.append(turns[1:], len(windows)) - 1][:len(turns)]


def _emit_grams(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, targets = [], []
            for rows, data, offsets in text_slices(batch, size=SLICE_BYTES):
                place, gram, _, _ = anchors(data, offsets)
                text = np.searchsorted(offsets, place, "right") - 1
                targets.append((gram % np.uint64(buckets)).astype(np.int32))
                parts.append(packed(_GRAM, doc=rows.column("doc_id").to_numpy()[text], block=rows.column("block").to_numpy()[text],
                                    at=place - offsets[text], gram=gram // np.uint64(buckets) & np.uint64(0xFFFFFFFF)))
            if parts:
                yield dealt(np.concatenate(parts), np.concatenate(targets), "bucket")
    return run


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the grams stand that occur in more than one document."""
    rows = from_blobs([blob for batch in batches for blob in batch.column("payload").to_pylist()], _GRAM)
    order = np.argsort(rows["gram"], kind="stable")
    gram, doc = rows["gram"][order], rows["doc"][order]
    if len(rows):
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        kept = rows[np.sort(order[np.repeat(several, np.diff(np.append(starts, len(order))))])]
        yield dealt(packed(_ANCHOR, doc=kept["doc"], at=kept["at"]), kept["block"], "block")


def _prefix_hash(body: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    up, down = powers(len(body) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((body.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    return mixed((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def _pieces(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces one after the other, and where each begins."""
    ends = np.cumsum(size)
    return data[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)], ends - size


def _row_numbers(texts: pa.Table) -> np.ndarray:
    """A number for each text of a block, the same for repeated rows and in every step."""
    doc, key = texts.column("doc_id"), texts.column("text_key").to_numpy()
    columns = [key, doc.fill_null(0).to_numpy(), doc.is_null().to_numpy()]
    order = np.lexsort(columns)
    fresh = np.any([np.diff(column[order], prepend=column[order][:1]) != 0 for column in columns], axis=0)
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(fresh)
    return numbers


def _emit_contexts(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("payload", pa.binary()), ("body", pa.binary())])

    def run(texts: pa.Table, places: pa.Table) -> pa.Table:
        wanted = np.sort(from_blobs(places.column("payload").to_pylist(), _ANCHOR), order=["doc", "at"])
        ids = np.unique(wanted["doc"])
        marks = np.searchsorted(ids, wanted["doc"]) << 32 | wanted["at"]
        found = []
        texts = texts.append_column("row", pa.array(_row_numbers(texts)))
        for batch in texts.combine_chunks().to_batches() if len(marks) else []:
            for rows, data, offsets in text_slices(batch, size=SLICE_BYTES):
                place, gram, first, last = anchors(data, offsets)
                text = np.searchsorted(offsets, place, "right") - 1
                doc = rows.column("doc_id").fill_null(0).to_numpy()[text]
                known = np.minimum(np.searchsorted(ids, doc), len(ids) - 1)
                mark = known << 32 | place - offsets[text]
                near = np.minimum(np.searchsorted(marks, mark), len(marks) - 1)
                missing = rows.column("doc_id").is_null().to_numpy(zero_copy_only=False)[text]
                kept = np.flatnonzero((marks[near] == mark) & (ids[known] == doc) & ~missing)
                start, stop = first[kept], last[kept] + LENGTH
                found.append((packed(_CONTEXT, doc=doc[kept], row=rows.column("row").to_numpy()[text[kept]], size=stop - start,
                                     at=start - offsets[text[kept]], anchor=place[kept] - start),
                              gram[kept], _pieces(data, start, stop - start)[0], _prefix_hash(data, start, stop)))
        if not found:
            return schema.empty_table()
        context, gram, body, whole = (np.concatenate(x) for x in zip(*found))
        block = int(texts.column("block")[0].as_py())
        # Of equal contexts only the earliest document's must be looked at further.
        repeat = context["doc"] > _earliest(whole, context["doc"])
        # The others are settled; they travel along, spread by block, to be returned with the rest.
        records = [(-1 - block, block, to_blob(_spans(context[repeat], 0, context["size"][repeat])), None)] if repeat.any() else []
        begins = np.cumsum(context["size"], dtype=np.int64) - context["size"]
        bucket = np.where(repeat, -1, (gram % np.uint64(buckets)).astype(np.int64))
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        for target, part in zip(used.tolist(), np.split(order, starts[1:])):
            if target >= 0:
                own, _ = _pieces(body, begins[part], context["size"][part].astype(np.int64))
                records.append((target, block, to_blob(context[part]), compressed(own.tobytes())))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*records), schema.types)], schema=schema)
    return run


def _spans(context: np.ndarray, low: np.ndarray | int, high: np.ndarray) -> np.ndarray:
    return packed(_SPAN, row=context["row"], start=context["at"] + low, stop=context["at"] + high)


def _earliest(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each element the smallest doc of its group."""
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], group[order][1:] != group[order][:-1]]))[:len(order)]
    out = np.empty(len(doc), np.int64)
    if len(order):
        out[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(order))))
    return out


def equal_suffixes(body: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Group suffixes by their first ``LENGTH`` bytes: equal numbers for equal strings.

    Shallow phase: multikey sorting, eight bytes at a time, only among suffixes that agree so
    far. Deep phase: each group left becomes a blind trie. A node skips to the first key in
    which any member differs from the group's first suffix and branches on that key alone.
    """
    padded = np.concatenate([body, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(body), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(body)]
    group = np.zeros(len(start), np.int64)
    active = np.arange(len(start))

    def split(members: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Renumber ``members`` by (group, key); returns those that still share a group."""
        order = np.lexsort((keys, group[members]))
        a, b = group[members][order], keys[order]
        fresh = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(order)]
        heads = np.flatnonzero(fresh)
        group[members[order]] = members[order][heads][np.cumsum(fresh) - 1]
        sizes = np.diff(np.append(heads, len(order)))
        return members[order][np.repeat(sizes > 1, sizes)]

    for depth in SHALLOW:
        active = split(active, key[start[active] + depth])
    while len(active):
        leader = group[active]
        branch = np.full(len(active), len(DEEP))
        for i in reversed(range(len(DEEP))):
            branch[key[start[active] + DEEP[i]] != key[start[leader] + DEEP[i]]] = i
        heads = np.flatnonzero(np.concatenate([[True], leader[1:] != leader[:-1]]))
        skip = np.repeat(np.minimum.reduceat(branch, heads), np.diff(np.append(heads, len(active))))
        open_ = skip < len(DEEP)
        active, skip = active[open_], skip[open_]
        active = split(active, key[start[active] + np.array(DEEP)[skip]])
    return group


def _repeated(context: np.ndarray, body: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(context, from, to) of the bytes in each context that an earlier document has as well."""
    size = context["size"].astype(np.int64)
    start = np.cumsum(size) - size
    whole, gram = np.empty(len(size), np.uint64), np.empty(len(size), np.uint64)
    for i in range(0, len(size), CONTEXTS_AT_ONCE):
        part = slice(i, i + CONTEXTS_AT_ONCE)
        own = body[start[i]:start[part][-1] + size[part][-1]]
        begins, anchor = start[part] - start[i], context["anchor"][part]
        whole[part] = _prefix_hash(own, begins, begins + size[part])
        gram[part] = _prefix_hash(own, begins + anchor, begins + anchor + GRAM)
    earliest = _earliest(whole, context["doc"])
    later = np.flatnonzero(context["doc"] > earliest)
    yield later, np.zeros(len(later), np.int64), size[later]
    first = np.flatnonzero(context["doc"] == earliest)
    order = first[np.argsort(gram[first], kind="stable")]
    # Equal windows have equal grams, so a part may end wherever the gram changes.
    ends = np.append(np.flatnonzero(gram[order][1:] != gram[order][:-1]) + 1, len(order))
    at = 0
    while at < len(order):
        stop = int(ends[np.searchsorted(ends, min(at + CONTEXTS_AT_ONCE, len(order)))])
        part = order[at:stop]
        at = stop
        own, begins = _pieces(body, start[part], size[part])
        count = size[part] - LENGTH + 1
        owner = np.repeat(np.arange(len(part)), count)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        doc = context["doc"][part][owner]
        hit = np.flatnonzero(doc > _earliest(equal_suffixes(own, begins[owner] + shift), doc))
        if len(hit):
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)]))
            tails = np.append(heads[1:], len(hit)) - 1
            yield part[owner[hit[heads]]], shift[hit[heads]], shift[hit[tails]] + LENGTH


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks, payloads, bodies = [], [], []
    for batch in batches:
        settled = batch.filter(batch.column("body").is_null())
        yield settled.select(["block", "payload"])
        for block, payload, body in zip(*(batch.filter(batch.column("body").is_valid()).column(c).to_pylist() for c in ("block", "payload", "body"))):
            payloads.append(payload)
            bodies.append(expanded(body))
            blocks.append((block, len(from_blobs([payload], _CONTEXT))))
    if blocks:
        context, body = from_blobs(payloads, _CONTEXT), np.frombuffer(b"".join(bodies), np.uint8)
        del payloads, bodies
        block = np.repeat(*np.array(blocks).T)
        which, low, high = (np.concatenate(x) for x in zip(*_repeated(context, body)))
        yield dealt(_spans(context[which], low, high), block[which], "block")


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    found = np.sort(from_blobs(spans.column("payload").to_pylist(), _SPAN), order=["row", "start"])
    numbers = _row_numbers(texts)
    first, last = (np.searchsorted(found["row"], numbers, side) for side in ("left", "right"))
    kept, removed = [], []
    for text, i, j in zip(texts.column("text").to_pylist(), first.tolist(), last.tolist()):
        data = (text or "").encode()
        runs: list[list[int]] = []
        for low, high in zip(found["start"][i:j].tolist(), found["stop"][i:j].tolist()):
            if runs and low <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], high)
            else:
                runs.append([low, high])
        edges = [0, *(x for run in runs for x in run), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "stop": b} for a, b in runs])
    return pa.Table.from_arrays(
        [texts.column("doc_id"), pa.array(kept, pa.binary()),
         pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))], ["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, removed): each text's UTF-8 bytes without those an earlier document has.

    ``removed`` lists the maximal removed runs as byte offsets [start, stop). A NULL text is
    empty. Strings are judged on the input, never across documents. Rows with one doc_id do
    not count as earlier than each other, and a row with a NULL doc_id keeps all its bytes and
    takes none from others. Other columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = 4 * partitions
    texts = docs.select(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"), F.lit(0)).alias("block"),
                        "doc_id", F.xxhash64("text").alias("text_key"), "text")
    grams = texts.where("doc_id is not null").mapInArrow(_emit_grams(partitions), "bucket int, payload binary")
    places = grams.repartitionById(partitions, F.col("bucket")).mapInArrow(_shared_grams, "block int, payload binary")
    by_block = texts.groupBy("block")
    contexts = by_block.cogroup(places.groupBy("block")).applyInArrow(
        _emit_contexts(partitions), "bucket int, block int, payload binary, body binary")
    spans = contexts.repartitionById(partitions, F.pmod("bucket", F.lit(partitions))).mapInArrow(_find_repeats, "block int, payload binary")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start: int, stop: int>>")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
