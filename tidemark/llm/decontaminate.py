"""Finding benchmark text in documents by winnowing.

A match is a *window*: ten consecutive words of a benchmark item, or all
words of a shorter item.  Both sides keep, of every run of neighbouring
k-word hashes, the smallest; k and the run length are chosen so that a run
covers exactly one window, and as the choice depends on the run alone, every
shared window shares a kept fingerprint.  Documents look their fingerprints
up in a bitmap of fixed size, extend each hit to the windows around it, and
only those few windows are joined with the benchmark's, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import hash_filter, may_hold, stage, unused
from .words import FOLDED_TERMS, Tokens, lists, slices, tokens

WINDOW = 10


def fingerprints(words: Tokens, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-word grams that are the smallest of a run
    covering ``length`` words; of equal ones the first counts."""
    k = (length + 1) // 2
    run = length - k + 1
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = words.grams(k)
    least, at = grams[:n].copy(), np.zeros(n, np.int64)
    for j in range(1, run):
        smaller = grams[j:n + j] < least
        least[smaller] = grams[j:n + j][smaller]
        at[smaller] = j
    chosen = np.unique((at + np.arange(n))[words.left()[:n] >= length])
    return chosen, grams[chosen]


def windows_near(words: Tokens, hits: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows that hold a hit fingerprint."""
    k = (length + 1) // 2
    start = np.zeros(len(words.hash), bool)
    for j in range(length - k + 1):
        start[np.maximum(hits - j, 0)] = True
    return np.flatnonzero(start & (words.left() >= length))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows with their length, the fingerprints of the items of
    that length class, and the items that hold them."""
    def run(batches):
        for batch, data, limits in slices(batches, "text"):
            words = tokens(data, limits, FOLDED_TERMS)
            ids, n = batch.column("item_id"), np.diff(words.first)
            for length in np.unique(np.minimum(n[n > 0], WINDOW)):
                whole = np.isin(words.row, np.flatnonzero(n >= WINDOW if length == WINDOW else n == length))
                for kind, (at, hashes) in enumerate([
                        fingerprints(words, int(length)),
                        (np.flatnonzero(words.left() >= length), words.grams(int(length))[words.left() >= length])]):
                    use = whole[at]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(words.row[at[use]])), pa.array(np.full(use.sum(), length, np.int32)),
                         pa.array(np.full(use.sum(), kind == 1)), pa.array(hashes[use].view(np.int64))],
                        ["item_id", "length", "is_window", "hash"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, length int, is_window boolean, hash bigint").distinct()


def suspects(docs: DataFrame, keep: list[str], filters: dict[int, np.ndarray], name: str, skip_clean: bool = False) -> DataFrame:
    """The kept columns, and a struct with the number of words and the windows
    that may match: their starts, lengths and hashes."""
    texts = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias(unused(docs, "_text")))
    column = texts.columns[-1]

    def run(batches):
        for batch, data, limits in slices(batches, column):
            words = tokens(data, limits, FOLDED_TERMS)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64))]
            for length, bitmap in filters.items():
                at, hashes = fingerprints(words, length)
                start = windows_near(words, at[may_hold(bitmap, hashes)], length)
                if len(start):
                    found.append((start, np.full(len(start), length, np.int32), words.grams(length)[start]))
            start, length, hashes = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(start, kind="stable")
            rows, n = words.row[start[order]], len(limits) - 1
            inside = start[order] - words.first[rows]
            out = pa.StructArray.from_arrays(
                [pa.array(np.diff(words.first)), lists(inside, rows, n), lists(length[order], rows, n),
                 lists(hashes[order].view(np.int64), rows, n)], ["n_words", "starts", "lengths", "hashes"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], out], [*keep, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1]]
    kind = "struct<n_words:bigint,starts:array<bigint>,lengths:array<int>,hashes:array<bigint>>"
    return texts.mapInArrow(run, ", ".join([*fields, f"`{name}` {kind}"]))


def covered(spans: Column) -> Column:
    """How many words a sorted array of (start, end) spans covers."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(spans, zero, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["to"]), F.lit(0))).alias("n"),
        F.greatest(s["to"], x["end"]).alias("to")))["n"]


def learn_benchmark(items: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """The benchmark's windows, and a fingerprint bitmap for each length."""
    marks = stage(benchmark_windows(items), "benchmark")
    lengths = sorted(r[0] for r in marks.select("length").distinct().collect())  # at most WINDOW of them
    filters = {n: hash_filter(marks.where((F.col("length") == n) & ~F.col("is_window")), "hash") for n in lengths}
    return marks.where("is_window").select("item_id", "length", "hash"), filters


def hits(found: DataFrame, windows: DataFrame) -> DataFrame:
    """For each row key of the suspects with a true hit: words hit and items."""
    spots = found.select("_row", F.explode(F.arrays_zip("_s.starts", "_s.lengths", "_s.hashes")).alias("w"))
    spots = stage(spots.select("_row", F.col("w.starts").alias("start"), F.col("w.lengths").alias("length"),
                               F.col("w.hashes").alias("hash")), "spots")
    known = windows.select("length", "hash").distinct()
    spans = (spots.join(known, ["length", "hash"]).groupBy("_row")
             .agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"))
             .select("_row", covered(F.col("spans")).alias("n_hit")))
    items = (spots.select("_row", "length", "hash").distinct().join(windows, ["length", "hash"])
             .groupBy("_row").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    return spans.join(items, "_row")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document: its words, the words inside any benchmark
    window, and the items these come from.

    Null and empty texts have no words and match nothing.  Items without an id
    still hit words but are not listed."""
    windows, filters = learn_benchmark(items)
    found = stage(suspects(docs, ["doc_id"], filters, "_s").withColumn("_row", F.monotonically_increasing_id()), "suspects")
    return (found.join(hits(found.where(F.size("_s.starts") > 0), windows), "_row", "left")
            .select("doc_id", F.col("_s.n_words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", F.array_sort(F.coalesce("items", F.array().cast("array<string>")))), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    windows, filters = learn_benchmark(items)
    s = unused(docs, "_s")
    found = suspects(docs, docs.columns, filters, s)
    own = [F.col(f"`{c}`") for c in docs.columns]
    clean = found.where(F.size(f"{s}.starts") == 0).select(*own)
    row = unused(found, "_row")
    doubtful = stage(found.where(F.size(f"{s}.starts") > 0).withColumn(row, F.monotonically_increasing_id()), "doubtful")
    hit = hits(doubtful.select(F.col(s).alias("_s"), F.col(row).alias("_row")), windows).select(F.col("_row").alias(row))
    return clean.unionByName(doubtful.join(hit, row, "left_anti").select(*own))
