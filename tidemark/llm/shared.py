"""Helpers the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to the cluster's shared folder and read them back, so
    that several outputs share them and a lost executor costs no recomputing."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark._jvm.System.gc()  # Spark removes the shuffle files of plans that are gone only then
    out = spark.read.schema(df.schema).parquet(path)
    out.staged = path
    return out


def discard(staged: DataFrame) -> None:
    """Delete the rows of a ``stage`` that nothing reads any more."""
    spark = staged.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(staged.__dict__.pop("staged"))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, name: str) -> str:
    """The name, with underscores until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def before(df: DataFrame, group: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that precede each row of its
    group, in the given order.

    A group may hold any share of all rows: the sorted rows are dealt out by
    range, sums run within each piece, and only the pieces' totals, one row
    for each piece and group, are added up across pieces.  Rows equal in
    ``order`` follow one another in some order.
    """
    keys = [F.col(c) for c in group]
    cut = df.withColumn("_tie", F.monotonically_increasing_id())
    cut = cut.repartitionByRange(*keys, *order, F.col("_tie")).withColumn("_piece", F.spark_partition_id())
    rows = stage(cut, "ordered")
    here = Window.partitionBy("_piece", *group).orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("_piece", *group).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    pieces = pieces.select(F.col("_piece").alias("_p"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], "_base")
    same = F.col("_piece") == F.col("_p")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    rows = rows.withColumn(name, F.coalesce(F.sum(value).over(here), F.lit(0)))
    return (rows.join(pieces, same).withColumn(name, F.col(name) + F.col("_base"))
            .drop("_tie", "_piece", "_p", "_base", *[f"_g{i}" for i in range(len(group))]))


FILTER_BITS = 26


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of 2**26 bits (8 MB) with the bit of every hash set.  Its
    size is the same for any number of hashes: it lets tasks pass over most
    rows that cannot match, and whatever it lets through is matched exactly
    afterwards."""
    slot = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    words = (hashes.groupBy(F.shiftright(slot, 6).alias("w"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits")))
    found = words.toArrow()  # at most 2**20 rows of 16 bytes
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[found["w"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


SLOTS = 1 << 12


def by_slot(hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Values of a batch gathered by slot, which is the first bits of their
    hash: ``slot`` and a list for each column.  Sent like this, a value takes
    its own few bytes of a shuffle and not those of a row."""
    slot = (hashes // np.uint64((1 << 64) // SLOTS)).astype(np.uint16)
    order = np.argsort(slot, kind="stable")
    held = np.bincount(slot, minlength=SLOTS)
    there = np.flatnonzero(held)
    limits = pa.array(np.concatenate([[0], np.cumsum(held[there])]).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), *[pa.ListArray.from_arrays(limits, pa.array(c[order])) for c in columns.values()]],
                                      ["slot", *columns])


def in_slots(rows: DataFrame, work: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Bring the values of ``by_slot`` together and hand them to ``work`` as
    arrays, first each value's slot.  It gets one or more whole slots at a time."""
    def flat(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        slot, *lists = [c.chunk(0) for c in table.columns]
        slot = np.repeat(slot.to_numpy(), pc.list_value_length(lists[0]).to_numpy())
        return work(slot, *[c.flatten().to_numpy(zero_copy_only=False) for c in lists])

    def run(batches):
        held = []  # rows of the last slot so far
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            if not len(slot):
                continue
            if held and held[-1].column("slot")[0].as_py() != slot[-1] or slot[0] != slot[-1]:
                cut = int(np.searchsorted(slot, slot[-1]))
                yield flat([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield flat(held)

    return rows.repartition("slot").sortWithinPartitions("slot").mapInArrow(run, schema)
