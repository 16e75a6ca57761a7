"""Rejecting abusive texts by words learned from labelled ones.

Half of a bounded sample of labelled documents shows which words recur in
toxic texts and hardly ever elsewhere.  The other half decides how many
different ones of them a text may hold: the exact binomial bound on clean
documents wrongly rejected must stay below ``alpha``, as for the other quality
rules.  With too few labels nothing is rejected.

Null and empty texts hold no words and stay.  Repeated rows are judged alike,
and texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import LEVELS, choose_cutoff
from .shared import stage, unused
from .words import FOLDED_TERMS, lists, slices, tokens

SAMPLE = 10_000  # labelled documents of each kind that are learned from
COMMON, SURE = 0.1, 0.95  # share of toxic texts with a word, and of its texts that are toxic if both kinds were as many


def _distinct(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each row, and their rows."""
    found = tokens(data, limits, FOLDED_TERMS)
    order = np.lexsort((found.hash, found.row))
    word, row = found.hash[order], found.row[order]
    new = np.append(True, (word[1:] != word[:-1]) | (row[1:] != row[:-1]))[:len(word)]
    return word[new].view(np.int64), row[new]


def learned_words(docs: DataFrame, labels: DataFrame, alpha: float = 0.05, delta: float = 0.05) -> tuple[np.ndarray, int]:
    """Hashes of abusive words, sorted, and how many of them a text may hold."""
    named = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    draw = F.xxhash64("doc_id")
    sample = named.where("toxic").orderBy(draw).limit(SAMPLE).unionByName(named.where("not toxic").orderBy(draw).limit(SAMPLE))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).alias("half"), "toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, limits in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("half"), batch.column("toxic"), lists(*_distinct(data, limits), batch.num_rows)], ["half", "toxic", "words"])

    seen = stage(texts.mapInArrow(run, "half bigint, toxic boolean, words array<bigint>"), "labelled-words")
    first = seen.where("half = 0")
    toxic, clean = first.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not clean:
        return np.zeros(0, np.int64), LEVELS
    bad, good = F.count_if("toxic") / toxic, F.count_if(~F.col("toxic")) / clean
    counts = first.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(bad.alias("bad"), good.alias("good"))
    rows = counts.where((F.col("bad") >= COMMON) & (F.col("bad") >= SURE * (F.col("bad") + F.col("good")))).select("word").collect()  # few: each is in a tenth of the toxic texts
    words = np.sort(np.array([r[0] for r in rows], np.int64))
    held = F.least(F.size(F.array_intersect("words", F.array(*map(F.lit, words.tolist())).cast("array<bigint>"))), F.lit(LEVELS))
    levels = seen.where("half = 1").groupBy(held.alias("level")).agg(F.count_if(~F.col("toxic")).alias("good"), F.count_if("toxic").alias("bad")).toPandas()
    return words, max(choose_cutoff(*(levels[c].to_numpy() for c in ("level", "good", "bad")), alpha, delta), 0)


def without_abuse(docs: DataFrame, labels: DataFrame, alpha: float = 0.05, delta: float = 0.05) -> DataFrame:
    """The documents that hold no more abusive words than allowed, with their
    own columns."""
    words, most = learned_words(docs, labels, alpha, delta)
    text = unused(docs, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, limits in slices(batches, text):
            word, row = _distinct(data, limits)
            held = np.bincount(row[np.isin(word, words)], minlength=batch.num_rows)
            yield batch.select(batch.schema.names[:-1]).filter(pa.array(held <= most))

    return docs.withColumn(text, F.col("text")).mapInArrow(run, docs.schema) if len(words) else docs
