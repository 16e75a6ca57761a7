"""Scoring texts with a hierarchical Pitman-Yor model.

Every word is a customer of the restaurant of the word before it.  A customer
joins a table that serves the same word or opens a new one, which sends a
customer on to the parent restaurant that all contexts share; the parent's new
tables draw from all known words and one for unknown ones, evenly.  Gibbs
sweeps seat each word's customers anew given all others, and predictive
probabilities are averaged over the sweeps after the first.

Every pair of neighbouring words has a row with its customers and tables, so the
model grows with the training texts.  Seats are sampled row by row: a row needs
only the parent's probability of its word and the number of tables in its
context, and a context may lie in any number of tasks.  A pair seen once has
one table and is never sampled.  Words, contexts and pairs that make up at least
2**-20 of all tokens are sent to every task, which no corpus can make more than
2**20 each; rarer ones meet their values in joins, where none of them is hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stage
from .words import FOLDED_WORDS, lists, slices, tokens

SHARE = 1 << 20  # one in so many tokens makes a word, context or pair common
END = np.uint64(0x5DEECE66D1234567)  # the token that closes every text
SWEEPS, STRENGTH, DISCOUNT = 4, 1.0, 0.8


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def with_ends(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word hashes and its end, their rows, and whether a text begins there."""
    words = tokens(data, limits, FOLDED_WORDS)
    hashes = np.insert(words.hash, words.first[1:], END)
    row = np.repeat(np.arange(len(limits) - 1), np.diff(words.first) + 1)
    return hashes, row, np.append(True, row[1:] != row[:-1])


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values in the sorted ones, -1 where missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[at] == values, at, -1)


def seat(customers: np.ndarray, chance: np.ndarray, open_mass: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables of each word after seating its customers: a new table opens with
    weight ``chance * open_mass``, old ones weigh their customers less the
    discount.  Customers come one by one at first, then in blocks of an eighth
    of those seated, among whom the odds hardly change."""
    tables = (customers > 0).astype(float)
    seated = tables.copy()
    active = np.flatnonzero(customers > 1)
    while len(active):
        block = np.minimum(np.maximum(seated[active] // 8, 1), customers[active] - seated[active])
        new = chance[active] * open_mass[active]
        odds = new / (new + seated[active] - discount * tables[active])
        tables[active] += rng.binomial(block.astype(np.int64), np.clip(odds, 0, 1))
        seated[active] += block
        active = active[seated[active] < customers[active]]
    return tables


def pair_keys(context, word):
    """One hash for each pair of word hashes; ``pair_key`` is the same for columns."""
    return context ^ (word << np.uint64(1))


def pair_key(context: Column, word: Column) -> Column:
    return context.bitwiseXOR(F.shiftleft(word, 1))


def counted(texts: DataFrame) -> DataFrame:
    """Counts of words by hash."""
    def run(batches):
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for _, data, limits in slices([batch], "text"):
                found.append(with_ends(data, limits)[0].view(np.int64))
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(n)], ["token", "n"])

    return texts.select("text").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def counted_pairs(texts: DataFrame) -> DataFrame:
    """Counts of neighbouring words by the hashes of both."""
    def run(batches):
        for batch in batches:
            before, after = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for _, data, limits in slices([batch], "text"):
                hashes, _, begins = with_ends(data, limits)
                pair = np.flatnonzero(~begins[1:])
                before.append(hashes[pair])
                after.append(hashes[pair + 1])
            before, after = np.concatenate(before), np.concatenate(after)
            _, first, n = np.unique(pair_keys(before, after), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(after[first].view(np.int64)), pa.array(n)],
                                             ["context", "word", "n"])

    return (texts.select("text").mapInArrow(run, "context bigint, word bigint, n bigint")
            .groupBy("context", "word").agg(F.sum("n").alias("n")))


def with_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join values by a key that both have.  Those marked ``common`` go to
    every task, so only rows with a rare key are shuffled."""
    common = F.broadcast(values.where("common").drop("common"))
    rare = rows.join(common.select(key), key, "left_anti").join(values.where("not common").drop("common"), key)
    return rows.join(common, key).unionByName(rare)


def seated(rows: DataFrame, discount: float, seed: list[int]) -> DataFrame:
    """Seat each row's ``n`` customers anew: sets ``tables`` from ``chance`` and ``mass``."""
    names = [c for c in rows.columns if c not in ("chance", "mass")]

    def run(batches):
        for batch in batches:
            n, chance, mass = (batch.column(c).to_numpy().astype(float) for c in ("n", "chance", "mass"))
            rng = np.random.default_rng([*seed, batch.column(0)[0].as_py() & 0xFFFFFFFF] if len(n) else 0)
            tables = pa.array(seat(n, chance, mass, discount, rng))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], tables], [*names, "tables"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*[f"{c} {kinds[c]}" for c in names], "tables double"]))


class Model:
    """A table with a row for each word and pair of the training texts.

    ``values`` has their hash as ``token``, their count ``n``, ``known`` (1 for
    a word), ``base`` (a word's log10 probability by counts) and ``score``.  A
    text's log10 probability is the sum of ``score`` over its words and pairs:
    a word brings the parent's probability of itself and the chance that what
    follows it comes from the parent, a pair what its own tables add."""

    def __init__(self, texts: DataFrame, seed: int = 29):
        words = stage(counted(texts), "words")
        total = words.agg(F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
        self.tokens, self.types = total[0] or 0, total[1]
        discount = min(max(total[2] / max(total[2] + 2 * total[3], 1), 0.05), 0.95)
        pairs = stage(counted_pairs(texts), "pairs")
        alone = pairs.groupBy("context").agg(F.count(F.when(F.col("n") == 1, 1)).alias("alone"), F.sum("n").alias("_n"))
        alone = stage(alone.select("context", "alone", self.common("_n")), "contexts")
        seats = with_values(pairs.where("n > 1"), alone, "context").withColumns({"tables": F.lit(1.0), "sum": F.lit(0.0)})
        parent = words.withColumn("sum", F.lit(0.0))
        opened, unknown = float(self.types), []
        for sweep in range(SWEEPS):
            # customers of a context's own tables reach the parent once for each table
            spared = seats.groupBy(F.col("word").alias("token")).agg(F.sum(F.col("n") - F.col("tables")).alias("spared"))
            customers = F.greatest(F.col("count") - F.coalesce("spared", F.lit(0.0)), F.lit(1.0))
            parent = parent.withColumnRenamed("n", "count").join(spared, "token", "left").select(
                "token", "count", "sum", customers.alias("n"), F.lit(1 / (self.types + 1)).alias("chance"), F.lit(STRENGTH + discount * opened).alias("mass"))
            parent = stage(seated(parent, discount, [seed, sweep, 0]), "parent")
            found = parent.agg(F.sum("tables"), F.sum("n")).first()
            opened, everyone = found[0] or 0.0, found[1] or 0.0
            unknown.append((STRENGTH + discount * opened) / (STRENGTH + everyone) / (self.types + 1))
            chance = (F.col("n") - discount * F.col("tables")) / (STRENGTH + everyone) + unknown[-1]
            parent = parent.select("token", F.col("count").alias("n"), (F.col("sum") + chance * int(sweep > 0)).alias("sum"), chance.alias("chance"))
            masses = seats.groupBy("context").agg((STRENGTH + DISCOUNT * (F.max("alone") + F.sum("tables"))).alias("mass"), F.sum("n").alias("_n"))
            seats = with_values(seats.drop("tables"), parent.select(F.col("token").alias("word"), "chance", self.common("n")), "word")
            seats = with_values(seats, masses.select("context", "mass", self.common("_n")), "context")
            seats = stage(seated(seats, DISCOUNT, [seed, sweep, 1]), "seats").withColumn("sum", F.col("sum") + F.col("tables") * int(sweep > 0))
            parent = parent.drop("chance")
        self.unknown = float(np.mean(unknown[1:]))
        self.values = stage(self._values(parent, pairs, seats), "values")

    def common(self, n: str) -> Column:
        return (F.col(n) * SHARE >= self.tokens).alias("common")

    def _values(self, parent: DataFrame, pairs: DataFrame, seats: DataFrame) -> DataFrame:
        """Rows of words and pairs from sums over the sweeps after the first."""
        mean = F.col("sum") / (SWEEPS - 1)
        pairs = (pairs.where("n = 1").withColumn("tables", F.lit(1.0))
                 .unionByName(seats.select("context", "word", "n", mean.alias("tables"))))
        contexts = pairs.groupBy("context").agg(F.sum("n").alias("_n"), (STRENGTH + DISCOUNT * F.sum("tables")).alias("mass"))
        contexts = stage(contexts.select("context", "mass", (F.col("mass") / (STRENGTH + F.col("_n"))).alias("back"), self.common("_n")), "masses")
        words = parent.select("token", "n", mean.alias("chance"))
        own = with_values(pairs, words.select(F.col("token").alias("word"), "chance", self.common("n")), "word")
        own = with_values(own, contexts.drop("back"), "context")
        gain = F.log10(1 + (F.col("n") - DISCOUNT * F.col("tables")) / (F.col("mass") * F.col("chance")))
        own = own.select(pair_key(F.col("context"), F.col("word")).alias("token"), "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), gain.alias("score"))
        words = words.join(contexts.select(F.col("context").alias("token"), "back"), "token", "left").select(
            "token", "n", F.lit(1).alias("known"), F.log10((F.col("n") + 1) / self.floor).alias("base"),
            (F.log10("chance") + F.log10(F.coalesce("back", F.lit(1.0)))).alias("score"))
        return words.unionByName(own)

    @property
    def floor(self) -> float:
        return float(self.tokens + self.types + 1)


def score_documents(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.

    Six in seven documents, by a checksum of their id, train the model; all
    are scored.  ``base_score`` is an add-one count model's log10 probability
    of the text, ``score`` that of this one.  A null or empty text has its end
    alone.  Without training texts every word is unknown."""
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = Model(texts.where("not held_out"))
    common = model.values.where(model.common("n")).drop("n").toPandas().sort_values("token")  # at most 2 * SHARE rows
    token, values = common["token"].to_numpy(np.int64), [common[c].to_numpy(float) for c in ("known", "base", "score")]

    def local(batches):
        for batch, data, limits in slices(batches, "text"):
            hashes, row, begins = with_ends(data, limits)
            n = len(limits) - 1
            keys = np.stack([hashes, pair_keys(np.roll(hashes, 1), hashes)], axis=1).view(np.int64)
            asked = np.stack([np.ones(len(hashes), bool), ~begins], axis=1)
            keys, rows = keys[asked], np.repeat(row, 2)[asked.ravel()]
            at = find(token, keys)
            here = at >= 0
            sums = [pa.array(np.bincount(rows[here], v[at[here]], n).astype(float)) for v in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.bincount(row, minlength=n)), *sums, lists(keys[~here], rows[~here], n)],
                ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    kind = docs.select("doc_id").dtypes[0][1]
    found = stage(texts.mapInArrow(local, f"doc_id {kind}, held_out boolean, n_tokens bigint, known double, base double, score double, rare array<bigint>")
                  .withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = model.values.where(~model.common("n")).select("token", F.col("known").alias("k"), F.col("base").alias("b"), F.col("score").alias("s"))
    rest = (found.select("_row", F.explode("rare").alias("token")).join(rare, "token").groupBy("_row")
            .agg(F.sum("k").alias("k"), F.sum("b").alias("b"), F.sum("s").alias("s")))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    unknown = F.col("n_tokens") - add("known", "k")
    return found.drop("rare").join(rest, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", add("known", "k").cast("long").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (add("base", "b") + unknown * float(np.log10(1 / model.floor))).alias("base_score"),
        (add("score", "s") + unknown * float(np.log10(model.unknown))).alias("score"))
