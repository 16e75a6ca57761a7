"""Linking documents whose word shingles overlap by a given Jaccard share.

Two sets that overlap enough differ in few shingles.  So the universe of
shingles is cut by hash into segments, more than two such sets can differ in,
and the sets must agree on some: each set is indexed by a hash of its subset
in every segment.

- Sizes are dealt into bands.  A set is indexed for its own band and the next,
  as a partner can't be larger than that; the band fixes the segments.
- A segment may also be indexed with one-deletion neighbours (its subset less
  one shingle each), which tolerates one difference there and counts double.
  How many segments are of which kind is chosen for each band by expected cost.
- Some segments to spare let each set leave out its smallest subsets, such as
  empty ones, which many sets share.
- Large sets are first cut into parts, as a sketch of fixed size says nothing
  about them.  In some part two sets differ by no more than the mean over all
  parts, so each part is indexed and sketched like a small set of its own.

Sets that share a signature are compared by size, by parity sketches of the
part it is from, which bound the difference from below, by sketches as long as
the sets, and then exactly on their texts.  A group of near
copies is first tied to a few of its members; only what stays apart is
compared across, so no group emits all its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .shared import by_slot, discard, hash_filter, in_slots, may_hold, SLOTS, stage, unused
from .words import FOLDED_WORDS, ODD, buffer_of, mix, repeats, slices, tokens

PERCENT, WORDS = 85, 4  # of the union shared, and words in a shingle
BITS = 512  # of the short sketch of a part, which joins compare; the wide one has about as many as the set has shingles
APART = BITS // 4  # the most by which linked parts may differ, so that a short sketch tells them from others
SKETCH = [f"s{i}" for i in range(BITS // 64)]
LARGEST = 1 << 40


@dataclass
class Bands:
    """For each band: its largest size, the parts of a set, and for each part
    the segments with neighbours, exact segments, and how many of these it
    leaves out."""

    top: np.ndarray
    parts: np.ndarray
    loose: np.ndarray
    exact: np.ndarray
    spare: np.ndarray


def allocate(size: int, apart: int) -> tuple[int, int, int]:
    """Segments for sets of a size that differ in at most ``apart`` shingles:
    with neighbours, exact, spare.  A sound choice has 2 * loose + exact =
    apart + 1 + spare.

    The cost counts signatures, chance matches with a hundred sets that share
    half their shingles, and kept empty subsets, which ten thousand share."""
    best = None
    for loose in range(min((apart + 1) // 2, 3) + 1):
        for spare in range(1 if loose else 8):
            exact = apart + 1 + spare - 2 * loose
            held = size / (loose + exact)
            empty = exact * math.exp(-held)
            kept_empty = 1 - math.exp(-empty) * sum(empty ** i / math.factorial(i) for i in range(spare + 1))
            cost = loose * (held + 1) + exact - spare + 100 * (exact - spare) * 0.5 ** held + 10_000 * kept_empty
            if best is None or cost < best[0]:
                best = cost, loose, exact, spare
    return best[1:]


def bands(percent: int) -> Bands:
    rows, low = [], 1
    while low < LARGEST:
        top = low * 100 // percent
        apart = 2 * top * (100 - percent) // (100 + percent)
        parts = apart // APART + 1
        rows.append((top, parts, *allocate(top // parts, apart // parts)))
        low = top + 1
    return Bands(*np.array(rows, np.int64).T)


def shingle_sets(data: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: hashes, their rows, and set sizes.
    A text with fewer than k words has them all as its only shingle."""
    words = tokens(data, limits, FOLDED_WORDS)
    hashes, use, count = words.grams(k), words.left() >= k, np.diff(words.first)
    for short in range(1, k):
        at = words.first[:-1][count == short]
        hashes[at], use[at] = words.grams(short)[at], True
    hashes, row = hashes[use], words.row[use]
    new = ~repeats(hashes ^ (row.astype(np.uint64) * ODD))[1]
    return hashes[new], row[new], np.bincount(row[new], minlength=len(limits) - 1)


def sums(values: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
    """64-bit wrapping sums by slot, from exact sums of both halves."""
    low = np.bincount(slot, (values & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    high = np.bincount(slot, (values >> np.uint64(32)).astype(float), n).astype(np.uint64)
    return low + (high << np.uint64(32))


def set_keys(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mix(sums(mix(hashes), row, len(sizes)) + sizes.astype(np.uint64))


def parts_of(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray, keys: np.ndarray, band: np.ndarray,
             plan: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The parts of sets as members of a band: the set and the key of each, and
    the part and the segment, counted through the whole set, of each shingle.
    The only part of a set has the set's key."""
    count, segments = np.where(sizes > 0, plan.parts[band], 0), plan.loose[band] + plan.exact[band]
    first = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(first[-1]) - first[owner]
    own = mix(keys[owner] + mix((band[owner] << 32 | number).astype(np.uint64) + ODD))
    segment = ((hashes >> np.uint64(32)) * (count * segments)[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    return owner, np.where(count[owner] == 1, keys[owner], own), first[row] + segment // segments[row], segment


def signatures(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray, keys: np.ndarray, plan: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Signature hashes of the sets and the key of the part that each is from."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    own, terms = np.searchsorted(plan.top, sizes), mix(hashes + ODD)
    for band in (own, own + 1):
        of, names, part, segment = parts_of(hashes, row, sizes, keys, band, plan)
        loose, exact, spare = plan.loose[band][of], plan.exact[band][of], plan.spare[band][of]
        base = np.concatenate([[0], np.cumsum(loose + exact)])
        slot = base[part] + segment % (loose + exact)[part]
        total, held = sums(terms, slot, base[-1]), np.bincount(slot, minlength=base[-1])
        owner = np.repeat(np.arange(len(of)), loose + exact)
        number = np.arange(base[-1]) - base[owner]
        first = np.searchsorted(of, of)  # the first part of the same set
        salt = mix((band[of[owner]] << 32 | np.arange(base[-1]) - base[first[owner]]).astype(np.uint64) + ODD)
        # exact segments in order of size and then hash; the first few are left out
        signs = mix(total + salt)
        rank = (owner.astype(np.uint64) << np.uint64(44)) | (np.minimum(held, 255).astype(np.uint64) << np.uint64(36)) | (signs >> np.uint64(28))
        rank[number < loose[owner]] |= np.uint64(255 << 36)
        order = np.argsort(rank)
        keep = np.ones(len(order), bool)
        keep[order] = (np.arange(len(order)) - base[owner[order]]) >= spare[owner[order]]
        found.append((signs[keep], names[owner[keep]]))
        near = number[slot] < loose[part]
        found.append((mix(total[slot[near]] - terms[near] + salt[slot[near]]), names[part[near]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def sketches(hashes: np.ndarray, row: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity of the shingles that fall on each bit, ``width`` bits for each
    row, packed to bytes, and the rows' limits.  As widths are powers of two, a
    sketch folds to a shorter one by exclusive or."""
    base = np.concatenate([[0], np.cumsum(width)])
    odd = np.bincount(base[row] + (hashes.astype(np.int64) & (width[row] - 1)), minlength=base[-1]) & 1
    return np.packbits(odd.astype(np.uint8)), base // 8


def part_sketches(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray, keys: np.ndarray, plan: Bands) -> pa.Array:
    """For each set a list of its parts, in both bands it is indexed for: key,
    number of parts, and short sketch."""
    found, own = [], np.searchsorted(plan.top, sizes)
    for band in (own, own + 1):
        of, names, part, _ = parts_of(hashes, row, sizes, keys, band, plan)
        bits = sketches(hashes, part, np.full(len(of), BITS))[0].reshape(len(of), -1).view(np.int64)
        use = (plan.parts[band][of] > 1) | (band is own)  # a set in one part is the same in both bands
        found.append((of[use], names[use], plan.parts[band][of][use], bits[use]))
    of, names, count, bits = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(of, kind="stable")
    columns = [names[order].view(np.int64), count[order], *[np.ascontiguousarray(b) for b in bits[order].T]]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(sizes)))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], ["part", "parts", *SKETCH]))


def apart_at_least(x: np.ndarray, y: np.ndarray) -> int:
    """The fewest shingles by which the sets of two wide sketches can differ."""
    x, y = (x, y) if len(x) > len(y) else (y, x)
    return int(np.bitwise_count(np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0) ^ y).sum())


def sets_of(docs: DataFrame, keep: list[str], plan: Bands, words: int) -> DataFrame:
    """The kept columns with each set's size, key, parts and wide sketch.  Sets
    are equal where their 64-bit keys are; an empty set has no key."""
    texts = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias(unused(docs, "_text")))
    column = texts.columns[-1]

    def run(batches):
        for batch, data, limits in slices(batches, column):
            hashes, row, sizes = shingle_sets(data, limits, words)
            n = len(sizes)
            keys = set_keys(hashes, row, sizes)
            wide, at = sketches(hashes, row, 1 << np.ceil(np.log2(np.maximum(sizes, BITS))).astype(np.int64))
            wide = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(wide)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes), pa.array(keys.view(np.int64), mask=sizes == 0),
                 part_sketches(hashes, row, sizes, keys, plan), wide], [*keep, "_n", "_key", "_parts", "_wide"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1]]
    parts = ", ".join(f"{c}: bigint" for c in ["part", "parts", *SKETCH])
    return texts.mapInArrow(run, ", ".join([*fields, "_n bigint", "_key bigint", f"_parts array<struct<{parts}>>", "_wide binary"]))


def signed(docs: DataFrame, plan: Bands, words: int, again: bool) -> DataFrame:
    """Signatures with keys of parts.  Of the parts of one batch with the same
    signature, the first stands for all across batches, with ``more`` set; the
    others come with ``again``.  So a signature that very many sets share
    crosses the cluster once for each batch.

    The first ones come many to a row, by slot, as most are unique and only
    sent to find that out.  A signature has 44 bits, those of its slot included:
    two that agree by chance only bring sets together that are then compared."""
    texts = docs.select("text")

    def run(batches):
        done: set[int] = set()  # sets signed by this task
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
            for _, data, limits in slices([batch], "text"):
                hashes, row, sizes = shingle_sets(data, limits, words)
                keys = set_keys(hashes, row, sizes)
                new = np.zeros(len(sizes), bool)
                for i, key in enumerate(keys.tolist()):
                    if sizes[i] and key not in done:
                        done.add(key)
                        new[i] = True
                use = new[row]
                found.append(signatures(hashes[use], row[use], np.where(new, sizes, 0), keys, plan))
            signs, keys = (np.concatenate(x) for x in zip(*found))
            shared, seen = repeats(signs)
            use = seen if again else ~seen
            signs, keys, more = signs[use], keys[use].view(np.int64), shared[use]
            if again:
                yield pa.RecordBatch.from_arrays([pa.array(whole_sign(signs // SLOT_SIZE, signs >> np.uint64(20))), pa.array(keys)], ["sign", "key"])
            else:
                yield by_slot(signs, sign=(signs >> np.uint64(20)).astype(np.uint32).view(np.int32), key=keys, more=more)

    return texts.mapInArrow(run, "sign bigint, key bigint" if again else "slot int, sign array<int>, key array<bigint>, more array<boolean>")


SLOT_SIZE = np.uint64((1 << 64) // SLOTS)


def whole_sign(slot: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Signatures from their slots and the 32 bits that follow."""
    return (slot.astype(np.uint64) * SLOT_SIZE | (low.astype(np.uint64) & np.uint64(0xFFFFFFFF)) << np.uint64(20)).view(np.int64)


def met(slot: np.ndarray, sign: np.ndarray, key: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """The signatures of whole slots that are found more than once."""
    sign = whole_sign(slot, sign)
    use = repeats(mix(sign.view(np.uint64)))[0] | more
    return pa.RecordBatch.from_arrays([pa.array(sign[use]), pa.array(key[use]), pa.array(more[use])], ["sign", "key", "more"])


def buckets(docs: DataFrame, plan: Bands, words: int) -> DataFrame:
    """Parts that share a signature with another: sign, key, and one of the
    parts as pivot, another one for each signature."""
    same = Window.partitionBy("sign")
    mixed = F.col("key").bitwiseXOR(F.col("sign"))
    first = in_slots(signed(docs, plan, words, False), met, "sign bigint, key bigint, more boolean")
    first = (first.withColumn("pivot", F.min(mixed).over(same).bitwiseXOR(F.col("sign")))
             .withColumn("_more", F.max("more").over(same)).withColumn("_last", F.max(mixed).over(same).bitwiseXOR(F.col("sign")))
             .where("_more or pivot <> _last").select("sign", "key", "pivot"))
    first = stage(first, "buckets")
    rest = signed(docs, plan, words, True).join(first.select("sign", "pivot").distinct(), "sign")
    found = stage(first.unionByName(rest).distinct(), "buckets")
    discard(first)
    return found


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes of two sets and the sketches of a part leave room for
    the wanted overlap."""
    n, m = F.col(f"{a}._n"), F.col(f"{b}._n")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (apart * F.col(f"{a}.parts") * (100 + percent) <= (100 - percent) * (n + m))


def verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs of set keys (a, b) whose sets overlap enough: first by their
    wide sketches, then shingle by shingle from a text of each set."""
    wide = sets.select("_key", "_n", "_wide")
    both = (pairs.join(wide.toDF("a", "n", "x"), "a").join(wide.toDF("b", "m", "y"), "b"))

    def near(batches):
        for batch in batches:
            total = (batch.column("n").to_numpy() + batch.column("m").to_numpy()) * (100 - percent)
            keep = [apart_at_least(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) * (100 + percent) <= t
                    for x, y, t in zip(batch.column("x"), batch.column("y"), total)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stage(both.select("a", "b", "n", "m", "x", "y").mapInArrow(near, "a bigint, b bigint"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    bitmap = hash_filter(wanted, "key")

    def texts(batches):
        done: set[int] = set()
        for batch, data, limits in slices(batches, "text"):
            hashes, row, sizes = shingle_sets(data, limits, words)
            keys = set_keys(hashes, row, sizes)
            use = (sizes > 0) & may_hold(bitmap, keys)
            for i in np.flatnonzero(use):
                use[i] = int(keys[i]) not in done
                done.add(int(keys[i]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("text")], ["key", "text"]).filter(pa.array(use))

    texts = docs.select("text").mapInArrow(texts, "key bigint, text string").join(wanted, "key", "left_semi")
    texts = stage(texts.dropDuplicates(["key"]), "set-texts")
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")

    def compare(batches):
        for batch in batches:
            link = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                hashes, _, sizes = shingle_sets(*buffer_of(pa.array([x.as_py(), y.as_py()])), words)
                common = len(hashes) - len(np.unique(hashes))
                link.append(100 * common >= percent * (len(hashes) - common))
            yield batch.select(["a", "b"]).filter(pa.array(link, pa.bool_()))

    links = stage(both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"), "links")
    discard(texts)
    return links


def linked_sets(docs: DataFrame, sets: DataFrame, percent: int, plan: Bands, words: int) -> DataFrame:
    """Components of linked sets: node, component.  ``sets`` has a row with
    size, parts and wide sketch for each key."""
    found = buckets(docs, plan, words)
    parts = sets.select("_key", "_n", F.inline("_parts"))

    def linkable(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("p._key", "q._key").alias("a"), F.greatest("p._key", "q._key").alias("b")).distinct()

    about = F.struct("_key", "_n", "parts", *SKETCH)
    near = found.where("key <> pivot").select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b")).distinct()
    near = (near.join(parts.select(F.col("part").alias("a"), about.alias("p")), "a")
            .join(parts.select(F.col("part").alias("b"), about.alias("q")), "b").where(may_link("p", "q", percent)))
    links = verified(docs, sets, linkable(near), percent, words)
    groups = stage(components(links), "groups")
    # signatures whose sets still lie in several components
    named = (parts.select("part", "_key").join(groups.withColumnRenamed("node", "_key"), "_key", "left")
             .select(F.col("part").alias("key"), F.coalesce("component", "_key").alias("component")))
    placed = found.select("sign", "key").join(named, "key")
    counts = placed.groupBy("sign", "component").agg(F.count("*").alias("n"))
    split = (counts.groupBy("sign").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main"))
             .where("parts > 1").select("sign", F.col("main.component").alias("main")))
    open_sets = stage(placed.join(split, "sign").join(parts.withColumnRenamed("part", "key"), "key"), "open-sets")
    apart = open_sets.where("component <> main").alias("p")
    across = apart.join(open_sets.alias("q"), (F.col("p.sign") == F.col("q.sign")) & (F.col("p.component") != F.col("q.component"))
                        & ((F.col("q.component") == F.col("q.main")) | (F.col("p.key") < F.col("q.key"))) & may_link("p", "q", percent))
    return components(groups.toDF("a", "b").unionByName(verified(docs, sets, linkable(across), percent, words)))


def link_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS,
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each document: the kept columns, the size of its shingle
    set, and the smallest doc_id among all it is linked with, directly or
    through others.

    Texts without words have an empty set and are linked with nothing.  Equal
    sets are linked, whatever their ids; null ids count only where a group has
    no other.  ``group`` names the group itself, null for empty sets."""
    plan = bands(percent)
    members = stage(sets_of(docs, list(keep), plan, words), "members")
    sets = stage(members.where("_key is not null").groupBy("_key")
                 .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ["_n", "_parts", "_wide"]]), "distinct-sets")
    groups = linked_sets(docs, sets, percent, plan, words)
    ids = stage(sets.select("_key", "doc_id").join(groups.withColumnRenamed("node", "_key"), "_key", "left")
                .withColumn("group", F.coalesce("component", "_key")), "named")
    least = ids.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    members = members.select(*keep, "_n", "_key").join(ids.join(least, "group").select("_key", "group", "component_id"), "_key", "left")
    return members.select(*keep, F.col("_n").alias("n_shingles"),
                          F.when(F.col("_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "group")


def one_of_each(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The documents without near copies: of each group of linked ones the one
    with the smallest doc_id stays, with its own columns; null ids come last.
    Texts without words all stay."""
    row = unused(docs, "_row")
    try:  # rows of Parquet files have a place of their own
        rows = docs.withColumn(row, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    linked = stage(link_documents(rows, percent, words, ("doc_id", row)), "linked")
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row))
    first = linked.where("group is not null").groupBy("group").agg(F.min(place).alias("first")).select(F.col("first")[row].alias(row))
    kept = first.union(linked.where("group is null").select(row))
    return rows.join(kept, row, "left_semi").drop(row)
