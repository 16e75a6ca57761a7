"""The corpus jobs over a folder of input tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare

from . import chat, decontaminate, infill, jaccard, linededup, mixing, pages, pieces, pitmanyor, quality, repeats, sharding


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepared(spark: SparkSession) -> SparkSession:
    """The session with the settings these jobs need."""
    prepare(spark).conf.set(BATCH_BYTES, 16 << 20)  # long texts come in smaller batches
    return spark


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return prepared(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base rules and the learned verdict for every document."""
    return quality.quality_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def plan_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_plan(table(spark, sf_dir, "documents"))


def assign_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard among 40 and its place in the shard."""
    return sharding.shard_plan(table(spark, sf_dir, "documents"), 40)


def find_benchmark_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items and words found in each document."""
    return decontaminate.contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the later copies of repeated three-line passages."""
    return linededup.without_repeated_lines(table(spark, sf_dir, "documents"))


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(table(spark, sf_dir, "pages"))


def rotate_speakers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return chat.perspectives(table(spark, sf_dir, "conversations"))


def link_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard.link_documents(table(spark, sf_dir, "documents")).drop("group")


def remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without the 200-byte strings found twice."""
    docs = table(spark, sf_dir, "documents")
    spark.conf.set(BATCH_BYTES, 4 << 20)  # its tasks hold a batch many times over: texts, spans, and what is left
    return repeats.without_repeats(docs).drop("kept")


def score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model trained on most."""
    return pitmanyor.score_documents(table(spark, sf_dir, "documents"))


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half of the documents with a part moved to the end, and proof that each
    text can be put together again."""
    out = infill.fill_in_middle(table(spark, sf_dir, "documents"))
    digest = lambda text: F.sha2(text, 256)
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                      digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def encode_pieces(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Every document in SentencePiece ids, and back.  The model defaults to
    the 32k byte-pair one in the folder that TOKENIZER_DIR names."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = pieces.decode_ids(pieces.encode_texts(table(spark, sf_dir, "documents"), model), model)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
