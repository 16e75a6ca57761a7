"""Dealing rows to numbered shards by jump consistent hashing.

A key walks through ascending shard numbers, each jump decided by the next
number of its own pseudo-random sequence; the last stop below the number of
shards is its shard.  No table of ring positions exists, and with one more
shard only the keys whose walk stops there move.

All of it is column expressions: the generator is the published 64-bit
linear congruential one, computed in decimals, which do not overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import before, unused

MULTIPLIER = 2862933555777941757
WRAP = "18446744073709551616"  # 2**64
SHORT_WALK = 12  # jumps tried first; few walks need more


def jump(key: Column, shards: int) -> Column:
    """The last two stops of the key's walk below ``shards``: struct<last, prior>.

    ``last`` is the shard among ``shards``; where it is the newest shard,
    ``prior`` is the shard among one fewer.  ``key`` is a long."""
    wide = "decimal(38,0)"
    start = F.when(key < 0, key.cast(wide) + F.lit(WRAP).cast(wide)).otherwise(key.cast(wide)).cast("decimal(20,0)")
    state = F.struct(start.alias("key"), F.lit(-1).cast("long").alias("prior"), F.lit(-1).cast("long").alias("last"),
                     F.lit(0).cast("long").alias("next"))

    def step(s: Column, _: Column) -> Column:
        key = ((s["key"] * F.lit(str(MULTIPLIER)).cast("decimal(19,0)") + 1) % F.lit(WRAP).cast("decimal(20,0)")).cast("decimal(20,0)")
        draw = F.floor(key / F.lit(1 << 33).cast("decimal(10,0)")).cast("double") + 1
        there = F.floor((s["next"] + 1).cast("double") * (F.lit(float(1 << 31)) / draw)).cast("long")
        moved = F.struct(key.alias("key"), s["last"].alias("prior"), s["next"].alias("last"), there.alias("next"))
        return F.when(s["next"] < shards, moved).otherwise(s)

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(min(SHORT_WALK, shards))), state, step)
    # each jump passes at least one shard, so no walk has more jumps than shards
    whole = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state, step)
    walk = F.when(walk["next"] >= shards, walk).otherwise(whole) if shards > SHORT_WALK else walk
    return F.struct(walk["last"].cast("int").alias("last"), walk["prior"].cast("int").alias("prior"))


def with_shard(df: DataFrame, key: str, shards: int, shard: str = "shard", grown: str = "grown_shard") -> DataFrame:
    """Add each row's shard and the shard it has when one more is appended.

    Rows with equal keys share a shard; so do all rows with a null key."""
    walk = unused(df, "_walk")
    stable = F.coalesce(F.xxhash64(F.col(f"`{key}`").cast("string")), F.lit(0).cast("long"))
    newest = F.col(f"{walk}.last") == shards
    return (df.withColumn(walk, jump(stable, shards + 1))
            .withColumn(shard, F.when(newest, F.col(f"{walk}.prior")).otherwise(F.col(f"{walk}.last")))
            .withColumn(grown, F.col(f"{walk}.last")).drop(walk))


def shard_plan(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row for each document: where it goes and its place there.

    ``size`` is the text's UTF-8 bytes plus 16 for the record around it, null
    text counting as empty; ``slot`` numbers each shard's rows from 0 in order
    of doc_id, rows with the same id and text in either order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), F.lit(1).alias("_one"))
    rows = before(with_shard(rows, "doc_id", shards), ["shard"], [F.col("doc_id"), F.col("text_crc32")], "_one", "slot")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
