"""Removing every byte that lies in a long string found elsewhere too.

A string of ``LENGTH`` bytes is a window.  Hashing all windows of a large
corpus into one shuffle would move many times the corpus, so they are told
apart step by step, each step a pass over the texts:

1. Each window is named after the smallest half-window gram it holds.  Equal
   windows have equal names, neighbouring windows mostly share one.  Windows
   whose name occurs only once anywhere are unique and done with.
2. Neighbouring windows of one name form a span.  Two spans with the same
   bytes settle all their windows at once.
3. Where spans of one name differ, they are cut into short spans, and these,
   where they still differ, into single windows.

A step only sends hashes of spans that the last one left open.  The filters
between steps are bitmaps of fixed size; what they let through by chance is
compared like the rest, so results are exact up to 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import discard, hash_filter, may_hold, stage
from .words import BASE, INVERSES, POWERS, _powers, mix, repeats, slices

LENGTH = 200
BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
CHUNK = 8  # windows in a short span
HELD = 1 << 18  # spans compared at once in a task
SPAN = ["core", "full", "key", "start", "end"]


class Windows:
    """All windows of a slice of texts: first byte, row, and naming gram."""

    def __init__(self, data: np.ndarray, limits: np.ndarray, length: int = LENGTH):
        self.length, self.gram = length, length // 2
        n = len(data)
        fits = n < len(POWERS)
        self.down = INVERSES if fits else _powers(pow(BASE, -1, 1 << 64), n + 1)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTES[data] * (POWERS[:n] if fits else _powers(BASE, max(n, 1))[:n]), out=self.total[1:])
        room = np.maximum(np.diff(limits) - length + 1, 0)
        self.row = np.repeat(np.arange(len(limits) - 1), room)
        self.start = np.arange(len(self.row)) + (limits[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]))[self.row]
        if not len(self.start):
            self.at = self.start
            return
        grams = self.hash(np.arange(n - self.gram + 1), self.gram)
        low = np.uint64(len(grams).bit_length())
        least = (grams >> low << low) | np.arange(len(grams), dtype=np.uint64)  # equal grams: the first
        span, reach = length - self.gram + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[self.start], least[self.start + span - reach])
        self.at = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)

    def hash(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.total[start + length] - self.total[start]) * self.down[start] + np.asarray(length).astype(np.uint64))

    def names(self, first: np.ndarray) -> np.ndarray:
        """Hashes of the naming grams of the windows.  As each is the smallest of
        many, they are mixed once more to spread over all numbers again: a
        filter goes by their first bits."""
        return mix(self.hash(self.at[first], self.gram))

    def runs(self, *kinds: np.ndarray) -> np.ndarray:
        """First of each run of windows of one row with equal kinds."""
        new = np.ones(len(self.start), bool)
        new[1:] = self.row[1:] != self.row[:-1]
        for kind in kinds:
            new[1:] |= kind[1:] != kind[:-1]
        return np.flatnonzero(new)

    def only(self, first: np.ndarray, use: np.ndarray) -> None:
        """Keep the windows of the runs in use."""
        keep = np.repeat(use, np.diff(np.append(first, len(self.start))))
        self.start, self.at, self.row = self.start[keep], self.at[keep], self.row[keep]


def spans(w: Windows, step: int, filters: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Spans of the step that the filters leave open: core, the hash of what
    all its windows share; full, the hash of all it covers; row, start, end."""
    first = w.runs(w.at)
    core = w.names(first)
    use = np.logical_and.reduce([may_hold(f, core) for f in filters[:2]])
    if step:
        w.only(first, use)
        number = (w.at - w.start) // CHUNK  # short spans are counted from the naming gram
        first = w.runs(w.at, number)
        core = w.hash(w.at[first] - number[first] * CHUNK, w.length - CHUNK + 1) + number[first].astype(np.uint64)
        use = np.ones(len(first), bool)
    if step == 2:
        use = may_hold(filters[2], core)
        held = np.diff(np.append(first, len(w.start)))[use]
        w.only(first, use)
        core = np.repeat(core[use], held)
        first, use = np.arange(len(w.start)), np.ones(len(w.start), bool)
    last = np.append(first[1:], len(w.start)) - 1
    first, last, core = first[use], last[use], core[use]
    start, end = w.start[first], w.start[last] + w.length
    # the place of the gram tells apart windows that lie differently in equal bytes
    return core, mix(w.hash(start, end - start) + (w.at[first] - start).astype(np.uint64)), w.row[first], start, end


def unseen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose key has not come before in this task: equal texts are
    known to repeat, so one stands for all."""
    done: set[int] = set()
    for batch in batches:
        new = []
        for key in batch.column("key").to_pylist():
            new.append(key not in done)
            done.add(key)
        yield batch.filter(pa.array(new, pa.bool_()))


def union(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each row with touching and overlapping ones made one, in order."""
    if not len(row):
        return row, start, end
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    far = row * (int(end.max()) + 1)
    reach = np.maximum.accumulate(far + end)
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (far[1:] + start[1:] > reach[:-1])))
    last = np.append(first[1:], len(row)) - 1
    return row[first], start[first], reach[last] - far[last]


def names_once_each(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for _, data, limits in slices(unseen(batches), "text"):
            w = Windows(data, limits, length)
            once, count = np.unique(w.names(w.runs(w.at)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64)), pa.array(count > 1)], ["name", "again"])

    return texts.select("key", "text").mapInArrow(run, "name bigint, again boolean")


def open_spans(texts: DataFrame, length: int, step: int, filters: list[np.ndarray]) -> DataFrame:
    """Spans of the step.  Those found twice in one batch are settled there:
    they come merged, without hashes, and one row without a place tells other
    tasks of each of their hashes."""
    def settled(parts):
        core, full, key, start, end = (np.concatenate(x) for x in zip(*parts))
        again, seen = repeats(full)
        keys, row = np.unique(key[again], return_inverse=True)
        row, first, last = union(row, start[again], end[again])
        hashes = lambda use: [pa.array(core[use].view(np.int64)), pa.array(full[use].view(np.int64))]
        one = again & ~seen
        for columns in ([*hashes(~again), *[pa.array(x[~again]) for x in (key, start, end)]],
                        [*hashes(one), *[pa.nulls(int(one.sum()), pa.int64())] * 3],
                        [*[pa.nulls(len(row), pa.int64())] * 2, pa.array(keys[row]), pa.array(first), pa.array(last)]):
            yield pa.RecordBatch.from_arrays(columns, SPAN)

    def run(batches):
        parts, held = [], 0
        for batch, data, limits in slices(unseen(batches), "text"):
            core, full, row, start, end = spans(Windows(data, limits, length), step, filters)
            parts.append((core, full, batch.column("key").to_numpy()[row], start - limits[row], end - limits[row]))
            held += len(core)
            if held >= HELD:
                yield from settled(parts)
                parts, held = [], 0
        if parts:
            yield from settled(parts)

    return texts.select("key", "text").mapInArrow(run, ", ".join(f"{c} bigint" for c in SPAN))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes (key, start, end) made of repeated windows, for texts
    with a key each; equal texts may come more than once."""
    names = names_once_each(texts, length).groupBy("name").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    filters = [hash_filter(names.where("n > 1 or again"), "name")]
    found = []
    for step in range(3):
        rows = stage(open_spans(texts, length, step, filters), "spans")
        kinds = stage(rows.where("full is not null").groupBy("core", "full").agg(
            (F.count("*") + F.count(F.when(F.col("key").isNull(), 1))).alias("n")), "span-kinds")
        shared = kinds.where("n > 1").select("full").distinct()
        settled = rows.where("full is null").select("key", "start", "end")
        found.append(stage(settled.unionByName(
            rows.where("key is not null").join(shared, "full", "left_semi").select("key", "start", "end")), "repeated-spans"))
        if step < 2:
            filters.append(hash_filter(kinds.groupBy("core").count().where("count > 1"), "core"))
        discard(rows)  # most spans were unique
        discard(kinds)
    return reduce(DataFrame.unionByName, found)


def merged(spans: DataFrame) -> DataFrame:
    """One row for each key with its spans merged and in order."""
    def run(batches):
        for batch in batches:
            held = batch.column("spans")
            flat, row = held.flatten(), pc.list_parent_indices(held).to_numpy()
            row, start, end = union(row, flat.field("start").to_numpy(), flat.field("end").to_numpy())
            at = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            places = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(pa.array(at), places)], ["key", "spans"])

    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")).mapInArrow(
        run, "key bigint, spans array<struct<start:bigint,end:bigint>>")


def cut(text: str | None, spans: list) -> tuple[int, int, int, str, bytes]:
    """Bytes, removed bytes, removed runs, digest of the rest, and the rest."""
    data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
    for start, end in spans:
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
            at = start
        removed += max(end - at, 0)
        at = max(at, end)
    kept.append(data[at:])
    rest = b"".join(kept)
    return len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each document: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and the kept bytes.

    Texts are UTF-8 bytes, null counting as none, and a cut may fall inside a
    character.  All occurrences of a repeated string go, the first included.
    Texts shorter than a window stay whole.  Those with nothing to remove are
    only told apart in Python, so that no task feeds one Python process from another."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    copies = texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end")).where(
        (F.col("n") > 1) & (F.col("end") >= length)).select("key", F.lit(0).cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    gone = stage(merged(repeated_spans(texts, length).unionByName(copies)), "removed")
    bitmap = hash_filter(gone.select(F.xxhash64("key").alias("key")), "key")
    spread = F.xxhash64("key")

    def mark(batches):  # texts with nothing to remove need no join
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(may_hold(bitmap, batch.column(3).to_numpy().view(np.uint64)))],
                                             ["doc_id", "text", "key", "hit"])

    def run(batches):
        for batch in batches:
            rows = [cut(t.as_py(), [(s["start"], s["end"]) for s in spans.as_py() or []]) for t, spans in zip(batch.column("text"), batch.column("spans"))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.select("doc_id").dtypes[0][1]
    marked = texts.select("doc_id", "text", "key", spread.alias("spread")).mapInArrow(mark, f"doc_id {kind}, text string, key bigint, hit boolean")
    data, none = F.coalesce("text", F.lit("")).cast("binary"), F.lit(0).cast("long")
    whole = marked.where("not hit").select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), none.alias("n_removed"),
                                           none.alias("n_spans"), F.sha2(data, 256).alias("kept_sha256"), data.alias("kept"))
    hit = marked.where("hit").join(gone, "key", "left").select("doc_id", "text", "spans")
    return whole.unionByName(hit.mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"))
