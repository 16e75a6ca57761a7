"""From raw documents to a clean, mixed and sharded training corpus.

Each stage takes the documents that the one before kept and returns them with
their own columns; the last one adds the shard.  Between stages the documents
are written as Parquet to the cluster's shared folder, so a lost executor
never costs more than a part of one stage.

Documents may have further columns of any name, which stay as they are.  Null
and empty texts are rejected by the first stage, repeated rows count as copies,
texts are read whole, and an empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import abuse, decontaminate, jaccard, mixing, quality, sharding
from tidemark.llm.jobs import prepared, table
from tidemark.llm.shared import stage, unused

SHARDS = 40


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from labels,
    and that are not abusive.  What the rules keep is stored, as it is read twice."""
    labels = table(spark, sf_dir, "labels")
    return abuse.without_abuse(stage(quality.keep_good(docs, labels), "good"), labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares its five-word shingles to 80 %."""
    return jaccard.one_of_each(docs, percent=80, words=5)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontaminate.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``shard``, the number of the shard their id belongs to;
    if they have such a column, the new one gets an underscore."""
    grown = unused(docs, "grown_shard")
    return sharding.with_shard(docs, "doc_id", SHARDS, unused(docs, "shard"), grown).drop(grown)


STAGES = [
    ("reject low quality", reject_low_quality),
    ("drop near copies", drop_near_copies),
    ("drop benchmark text", drop_benchmark_text),
    ("mix sources", mix_sources),
    ("assign shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(prepared(spark), docs, sf_dir), name.replace(" ", "-"))
    return docs
