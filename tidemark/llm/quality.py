"""Quality rules whose cutoffs come from labelled documents.

Each rule measures a ratio on the text.  For each stratum (by default the
language) half of the labelled documents, by a hash of their id, say how many
points a ratio brings: one each time the share of bad documents that reach it
is another ``2 ** 0.5`` times that of good ones.  A document's points are added
up over the rules, and a single cutoff on the sum is learned from the other
half, so that with confidence ``1 - delta`` no stratum rejects more than
``alpha`` of its good documents:

- For each candidate cutoff the exact binomial tail says how likely the few
  rejected good documents seen would be if the true rate were above ``alpha``.
- Candidates are tested from the loosest to the strictest and testing stops
  at the first failure, so many candidates cost no confidence.  ``delta`` is
  split evenly over the strata.
- Among the certified cutoffs the one is used that rejects the most bad
  documents, less ten times the good ones.  A stratum where that gains nothing,
  or with too few labels to certify anything, rejects nothing.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stage, unused
from .words import LINES, ODD, WORDS, per_row, repeats, slices, tokens

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits"]
MEASURES = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
SYMBOLS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MARKS[list(b"!?")] = True
LEVELS = 1000  # thousandths of a rule's scale, and more points than any document gets


def measure(data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
    """The counts of COUNTS for each text."""
    words, lines = tokens(data, limits, WORDS), tokens(data, limits, LINES)
    n = len(limits) - 1
    in_word = (WORDS[data] != 0) & ((data & 0xC0) != 0x80)
    own = lambda hashes, row: hashes ^ (row.astype(np.uint64) * ODD)  # equal within a text only
    with_word = np.unique(np.searchsorted(lines.begin, words.begin, "right") - 1)
    seen = repeats(own(lines.hash, lines.row)[with_word])[1]
    dup_lines = np.bincount(lines.row[with_word][seen], minlength=n)
    windows = np.flatnonzero(words.left() >= 3)
    again = np.zeros(len(words.hash) + 2, bool)
    again[windows] = repeats(own(words.grams(3)[windows], words.row[windows]))[0]
    again[2:] |= again[:-2] | again[1:-1]
    again[1] |= again[0]
    repeated = np.bincount(words.row[again[:len(words.row)]], minlength=n)
    return [np.diff(words.first), per_row(in_word, limits), per_row(SYMBOLS[data], limits), dup_lines, repeated,
            np.bincount(lines.row[with_word], minlength=n), per_row((data >= 65) & (data <= 90), limits), per_row(MARKS[data], limits),
            per_row((data >= 48) & (data <= 57), limits)]


def measured(docs: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """The kept columns of docs and a struct of COUNTS for each row's text."""
    texts = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias(unused(docs, "_text")))
    column = texts.columns[-1]

    def run(batches):
        for batch, data, limits in slices(batches, column):
            counts = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in measure(data, limits)], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], [*keep, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[F.col(f"`{c}`") for c in keep]).schema)
    return texts.mapInArrow(run, f"{schema}, `{name}` {MEASURES}" if keep else f"`{name}` {MEASURES}")


def base_failed(m: str) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    words, repeated = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def rule_levels(m: str) -> dict[str, Column]:
    """Each rule's ratio in thousandths; higher is worse."""
    n = lambda c: F.col(f"{m}.{c}")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    ratios = {
        "symbols": share(n("n_symbols"), n("n_words")),
        "repeated_lines": share(n("n_dup_lines"), n("n_lines")),
        "repeated_words": share(n("n_repeat_words"), n("n_words")),
        "long_words": share(n("word_chars"), n("n_words") * 20),
        "short_words": 1 - share(n("word_chars"), n("n_words") * 20),
        "capitals": share(n("n_capitals"), n("word_chars")),
        "marks": share(n("n_marks"), n("n_words")),
        "digits": share(n("n_digits"), n("word_chars")),
    }
    return {k: F.least(F.floor(v * LEVELS), F.lit(LEVELS)).cast("int") for k, v in ratios.items()}


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for n trials of chance p; 1 where k is not below the mean,
    as no such k certifies anything.  Below it the terms fall from k down, so
    the sum ends where they no longer count."""
    if k >= n * p:
        return 1.0
    term = total = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                            + k * math.log(p) + (n - k) * math.log1p(-p))
    while k > 0 and term > total * 1e-15:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return total


def choose_cutoff(level: np.ndarray, good: np.ndarray, bad: np.ndarray, limit: float, delta: float) -> int:
    """The level above which documents are rejected, from counts of good and bad
    documents by level; LEVELS rejects nothing."""
    order = np.argsort(level)[::-1]
    total_good, total_bad = int(good.sum()), int(bad.sum())
    best, gain, lost, won = LEVELS, 0.0, 0, 0
    for i in order:  # reject this level and all above it
        lost, won = lost + int(good[i]), won + int(bad[i])
        if binomial_tail(lost, total_good, limit) > delta:
            break
        value = won / max(total_bad, 1) - 10 * lost / max(total_good, 1)
        if value > gain:
            best, gain = int(level[i]) - 1, value
    return best


def point_levels(level: np.ndarray, good: np.ndarray, bad: np.ndarray) -> list[int]:
    """The levels of a rule that bring one more point each, ascending."""
    order = np.argsort(level)[::-1]
    share = lambda n: (np.cumsum(n[order]) + 1) / (n.sum() + 1)  # of those at this level or above
    points = np.floor(2 * np.log2(share(bad) / share(good)))[::-1]
    points = np.maximum.accumulate(np.maximum(points, 0)).astype(int)
    return np.repeat(level[order][::-1], np.diff(points, prepend=0)).tolist()


def points(levels: dict[str, Column], steps: Column) -> Column:
    """The sum of a document's points; ``steps`` maps rules to their point levels."""
    def reached(rule: str) -> Column:
        return F.greatest(F.size(F.filter(steps[rule], lambda x: x <= levels[rule])), F.lit(0))

    return F.least(reduce(Column.__add__, map(reached, levels)), F.lit(LEVELS))


def learn_cutoffs(measures: DataFrame, labels: DataFrame, m: str, stratum: str, alpha: float, delta: float) -> DataFrame:
    """A row for each stratum with labels: its value, each rule's point levels
    and the cutoff on the sum of points.

    A document id labelled both good and bad is left out."""
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("_low"), F.max("quality").alias("_good")).where("_low = _good").drop("_low"))
    levels = rule_levels(m)
    seen = stage(measures.where(~base_failed(m)).join(marks, "doc_id")
                 .select(F.col(f"`{stratum}`").alias("stratum"), (F.col("_good") > 0).alias("is_good"),
                         (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("fits"), F.struct(*[v.alias(k) for k, v in levels.items()]).alias("levels")),
                 "labelled")
    counts = [F.count(F.when(F.col("is_good"), 1)).alias("good"), F.count(F.when(~F.col("is_good"), 1)).alias("bad")]
    strata = max(1, seen.select("stratum").distinct().count())
    kind = seen.schema["stratum"].dataType.simpleString()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:  # at most LEVELS + 1 rows
        found = point_levels(*(rows[c].to_numpy() for c in ("level", "good", "bad")))
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]], "rule": [rows["rule"].iloc[0]], "steps": [found]})

    rules = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.col("levels")[k].alias("level")) for k in levels]))
    steps = (seen.where("fits").select("stratum", "is_good", rules.alias("r")).groupBy("stratum", "r.rule", "r.level").agg(*counts)
             .groupBy("stratum", "rule").applyInPandas(fit, f"stratum {kind}, rule string, steps array<int>"))
    steps = stage(steps.groupBy(F.col("stratum").alias("_s")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "steps"))).alias("steps")), "points")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:  # at most LEVELS + 1 rows
        cutoff = choose_cutoff(*(rows[c].to_numpy() for c in ("level", "good", "bad")), alpha, delta / strata)
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]], "cutoff": [cutoff]})

    level = points({k: F.col("levels")[k] for k in levels}, F.col("steps"))
    cutoffs = (seen.where("not fits").join(steps, F.col("stratum").eqNullSafe(F.col("_s"))).groupBy("stratum", level.alias("level")).agg(*counts)
               .groupBy("stratum").applyInPandas(choose, f"stratum {kind}, cutoff int"))
    return stage(cutoffs.join(steps, F.col("stratum").eqNullSafe(F.col("_s"))).drop("_s"), "cutoffs")


def judged(measures: DataFrame, cutoffs: DataFrame, m: str, stratum: str) -> DataFrame:
    """Add booleans ``base_failed`` and ``kept`` for measured documents."""
    over = F.coalesce(points(rule_levels(m), F.col("_cut.steps")) > F.col("_cut.cutoff"), F.lit(False))
    cuts = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct("steps", "cutoff").alias("_cut"))
    failed = base_failed(m)
    return (measures.join(cuts, F.col(f"`{stratum}`").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~over)
            .drop("_stratum", "_cut"))


def quality_report(docs: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = 0.05, delta: float = 0.05) -> DataFrame:
    """One row for each document: doc_id, the counts, base_failed and kept.

    Null or empty text has no words and fails the base rules.  Repeated ids
    are judged row by row."""
    rows = stage(measured(docs, "_m", ["doc_id", stratum]), "measures")
    cutoffs = learn_cutoffs(rows, labels, "_m", stratum, alpha, delta)
    return judged(rows, cutoffs, "_m", stratum).select("doc_id", "_m.*", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = 0.05, delta: float = 0.05) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    rows = stage(measured(docs, "_m", ["doc_id", stratum]), "measures")
    cutoffs = learn_cutoffs(rows, labels, "_m", stratum, alpha, delta)
    m = unused(docs, "_m")
    found = measured(docs, m, docs.columns).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col(m).alias("_m"), F.col(f"`{stratum}`").alias("_in"))
    return judged(found, cutoffs, "_m", "_in").where("kept").select("_doc.*")
