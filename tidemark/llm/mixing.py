"""Mixing sources to target weights in equal blocks of words.

Sources get target sizes by weight.  The mix is cut into a fixed number of
equal blocks, and Sainte-Lague apportionment hands them out one by one: the
next block goes to the source with the highest quotient of target and
``2 * blocks so far + 1``.  The first blocks make the first output shard and
so on, which gives whole quotas for every shard and keeps each shard's mix
near the targets.  Each source then lays its documents in a seeded order and
gives as many blocks from the start of that line as its quota says, starting
over when the line ends.  A source whose target is less than one block gives
just its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import before, stage, unused
from .words import WORDS, slices, tokens

SHARDS, BLOCKS = 64, 16384  # output shards, and blocks in each
MOST = 3  # a source, and a document, is used at most so many times


def with_size(docs: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """The kept columns and each text's number of words."""
    texts = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias(unused(docs, "_text")))
    column = texts.columns[-1]

    def run(batches):
        for batch, data, limits in slices(batches, column):
            starts = WORDS[data] != 0
            starts[1:] &= WORDS[data[:-1]] == 0
            edges = limits[:-1][limits[:-1] < len(data)]
            starts[edges] = WORDS[data[edges]] != 0
            total = np.concatenate([[0], np.cumsum(starts, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.diff(total[limits]))], [*keep, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1]]
    return texts.mapInArrow(run, ", ".join([*fields, f"`{name}` bigint"]))


def targets(sources: DataFrame, weights: Column) -> DataFrame:
    """Add ``target``: shares by weight of everything there is, but at most
    MOST times a source's size; what that cuts off is shared out again."""
    sources = sources.withColumn("weight", weights.cast("double"))
    full, level = F.lit(False), 0.0
    while True:  # each pass fills at least one more source, and in practice a few passes fill all
        row = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, MOST * F.col("source_size")).otherwise(0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count(F.when(full, 1)).alias("full")).first()
        level = (row["all"] - row["used"]) / row["weight"] if row["weight"] else level
        more = F.col("weight") * level > MOST * F.col("source_size")
        if not row["weight"] or sources.where(more & ~full).isEmpty():
            return sources.withColumn("target", F.least(F.col("weight") * level, (MOST * F.col("source_size")).cast("double")))
        full = more


def quotas(sources: DataFrame, shards: int = SHARDS, blocks: int = BLOCKS) -> DataFrame:
    """Blocks for each source and output shard: source, shard, blocks."""
    n = shards * blocks
    total = sources.agg(F.sum("target"), F.count("*")).first()
    if not total[0]:
        return sources.select("source", F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("blocks")).limit(0)
    # no source gets more seats than its target over the smallest possible divisor
    most = F.floor(F.col("target") * (n + total[1]) / total[0] + 1).cast("long")
    seats = (sources.where("target > 0").select("source", "rank", "target", F.explode(F.sequence(F.lit(0).cast("long"), most)).alias("seat"))
             .select("source", "rank", (-F.col("target") / (2 * F.col("seat") + 1)).alias("quotient"), F.lit(1).alias("_one"), F.lit(0).alias("_all")))
    placed = before(seats, ["_all"], [F.col("quotient"), F.col("rank")], "_one", "place").where(F.col("place") < n)
    return placed.groupBy("source", F.floor(F.col("place") / blocks).cast("long").alias("shard")).agg(F.count("*").alias("blocks"))


def mix_plan(docs: DataFrame, weights=(1, 2, 3), seed: int = 17, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """One row for each document with the words the mix takes from it.

    Sources, in order of code points with null last, get the weights in turn.
    ``taken`` counts a document's words once for each time they are used; a
    null or empty text has none.  The plan depends on the rows and the seed
    alone."""
    rows = stage(with_size(docs, "size", list(keep)), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_one", F.lit(1)).withColumn("_all", F.lit(0))
    ranked = before(sources, ["_all"], [F.col("source").isNull(), F.col("source")], "_one", "rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    aims = stage(targets(stage(ranked.drop("_one", "_all"), "sources"), turn), "targets")
    given = quotas(aims).groupBy(F.col("source").alias("_s")).agg(F.sum("blocks").alias("blocks"))
    block = (aims.agg(F.sum("target")).first()[0] or 0.0) / (SHARDS * BLOCKS)
    given_words = F.when(F.col("target") < block, F.ceil("target")).otherwise(F.round(F.coalesce("blocks", F.lit(0)) * F.lit(block)))
    words = F.least(given_words.cast("long"), MOST * F.col("source_size"))
    shares = stage(aims.join(given, F.col("source").eqNullSafe(F.col("_s")), "left")
                   .select(F.col("source").alias("_s"), "source_size", "target", words.alias("_words")), "shares")
    line = before(rows, ["source"], [F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("doc_id"), F.col("size")], "size", "_from")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("_words") / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.col("_words") - rounds * F.col("source_size")
    last = F.least(F.greatest(rest - F.col("_from"), F.lit(0)), F.col("size"))
    return (line.join(shares, F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken"),
                    *[c for c in keep if c != "doc_id"]))


def mixed(docs: DataFrame, weights=(1, 2, 3), seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as the plan uses it, with its own
    columns.  The one document of a source that the plan cuts comes whole if at
    least half of it is used.  Texts without words are left out."""
    row = unused(docs, "_row")
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    plan = mix_plan(rows, weights, seed, ("doc_id", "source", row)).where("size > 0")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    plan = plan.select(row, F.explode(F.array_repeat(F.lit(1), times))).select(row)
    return rows.join(plan, row).drop(row)
