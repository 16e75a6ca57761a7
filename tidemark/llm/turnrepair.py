"""Repair of conversations whose turns are missing, empty, repeated or cut off.

A sound conversation is empty, or an optional system turn followed by user and
assistant in turns.  Each conversation gets the cheapest edits that make it
sound, written as one letter for each edit:

    K keep 0    R give the turn to user or assistant 1    D delete 2
    I insert an empty user or assistant turn 5

Blank and repeated turns must go.  A turn without a closing mark costs 5 more
if it stays.  Of equally cheap edits those first in the alphabet are taken.

Turns are aligned with the role sequence of every feasible length.  The best
cost so far bounds both the lengths tried and the band of the alignment's
table.  Long conversations are cut into stretches, each aligned once from
every state of the sequence it may start in; joining the stretches afterwards
gives the same edits as one large table.  So turns are dealt out by range,
and a conversation may span any number of tasks.

Turns are taken by number, nulls first, then by role and text.  Null roles and
texts count as one blank, null conversation ids are one conversation, and
other columns are left out.  An empty table gives no rows.  Only what is one
value by nature meets in one place: a conversation's letters, and its turns
while they are written out one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stage

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
STRETCH = 32  # turns aligned at once
START, AFTER = 0, {"s": 1, "u": 2, "a": 3}  # states: nothing yet, or the role written last
SOUND = (START, AFTER["a"])
ROLES = {"u": "user", "a": "assistant"}

Best = dict[tuple[int, int], tuple[int, str]]  # (state before, state after): cost and letters
Turn = tuple[str, str]  # first letter of the role; fault: b(lank), d(uplicate), t(runcated) or none


def targets(state: int, length: int) -> list[str]:
    """Role letters that may follow a state."""
    order = "au" if state == AFTER["u"] else "ua"
    plain = (order * (length // 2 + 1))[:length]
    return [plain, "s" + plain[:-1]] if state == START and length else [plain]


def aligned(turns: tuple[Turn, ...], target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from turns to target, first in the alphabet, or None
    if they cost more than the limit.  ``rest[i][j]`` is what turns from i on
    cost against the target from j on, for places within the band."""
    n, m = len(turns), len(target)
    deletes, inserts, never = limit // DELETE, limit // INSERT, limit + 1
    rest = [[never] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0

    def edits(i: int, j: int) -> tuple:
        role, fault = turns[i] if i < n else ("", "b")
        want = target[j] if j < m else ""
        stays = rest[i + 1][j + 1] + CUT_OFF * (fault == "t") if want and fault not in ("b", "d") else never
        return (("D", DELETE + rest[i + 1][j]), ("I", INSERT + rest[i][j + 1] if want in ROLES else never),
                ("K", stays if role == want else never), ("R", REROLE + stays if want in ROLES else never))

    for i in range(n, -1, -1):
        low, high = max(0, i - deletes, i + m - n - inserts), min(m, i + inserts, i + m - n + deletes)
        for j in range(high, low - 1, -1):
            if (i, j) != (n, m):
                rest[i][j] = min(never, *(cost for _, cost in edits(i, j)))
    if rest[0][0] > limit:
        return None
    i = j = 0
    letters = []
    while (i, j) != (n, m):
        letter = next(letter for letter, cost in edits(i, j) if cost == rest[i][j])
        letters.append(letter)
        i, j = i + (letter != "I"), j + (letter != "D")
    return rest[0][0], "".join(letters)


@lru_cache(1 << 14)
def stretch(turns: tuple[Turn, ...], state: int) -> dict[int, tuple[int, str]]:
    """For each state that turns can end in: the cheapest edits."""
    stay = sum(fault not in ("b", "d") for _, fault in turns)
    least = lambda length: DELETE * (len(turns) - stay) + max(INSERT * (length - stay), DELETE * (stay - length))
    best: dict[int, tuple[int, str]] = {}
    most = stay + (DELETE * stay + 2 * INSERT) // INSERT  # longer ones cost more than to start anew
    for length in sorted(range(most + 1), key=least):
        for target in targets(state, length):
            end = AFTER[target[-1]] if target else state
            limit = best[end][0] if end in best else DELETE * len(turns) + INSERT * length
            if least(length) <= limit and (found := aligned(turns, target, limit)):
                best[end] = min(best.get(end, found), found)
    return best


def joined(left: Best, right: Best) -> Best:
    out: Best = {}
    for (before, middle), (cost, letters) in left.items():
        for (start, after), (more, others) in right.items():
            if start == middle:
                found = cost + more, letters + others
                out[before, after] = min(out.get((before, after), found), found)
    return out


class Summary:
    """Neighbouring turns of one conversation: their best edits, and how many
    neighbours have roles in an order that can't be."""

    def __init__(self, best: Best, first: str, last: str, illegal: int, size: int = 1):
        self.best, self.first, self.last, self.illegal, self.size = best, first, last, illegal, size

    @staticmethod
    def of(turns: list[Turn], states: tuple[int, ...]) -> "Summary":
        best = {(a, b): found for a in states for b, found in stretch(tuple(turns), a).items()}
        roles = [role for role, _ in turns]
        return Summary(best, roles[0], roles[-1], sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))

    def __add__(self, other: "Summary") -> "Summary":
        gap = self.last + other.first not in ("su", "ua", "au")
        return Summary(joined(self.best, other.best), self.first, other.last, self.illegal + other.illegal + gap, self.size + other.size)


def summed(parts: list[Summary]) -> Summary:
    while len(parts) > 1:
        parts = [parts[i] + parts[i + 1] if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


PART = "place long, first string, last string, illegal long, steps array<struct<before: int, after: int, cost: long, letters: string>>"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in a task's sorted turns.  Only the first
    one there may have begun elsewhere, so others start from nothing."""
    states: tuple[int, ...] = (START, *AFTER.values())
    parts: list[Summary] = []
    turns: list[Turn] = []
    now = place = None

    def close() -> None:
        parts.append(Summary.of(turns, states if not parts else (START, *AFTER.values())))
        turns.clear()
        while len(parts) > 1 and parts[-2].size <= parts[-1].size:
            parts[-2:] = [parts[-2] + parts[-1]]

    def row() -> dict:
        close()
        whole = summed(parts)
        steps = [{"before": a, "after": b, "cost": c, "letters": t} for (a, b), (c, t) in whole.best.items()]
        return {"conv_id": now, "place": place, "first": whole.first, "last": whole.last, "illegal": whole.illegal, "steps": steps}

    schema = None
    for batch in batches:
        step = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())])
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("first", pa.string()),
                            ("last", pa.string()), ("illegal", pa.int64()), ("steps", pa.list_(step))])
        out = []
        for conv, at, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and conv != now:
                out.append(row())
                parts, states = [], (START,)
            if not turns and not parts:
                now, place = conv, at
            elif len(turns) == STRETCH:
                close()
            turns.append((role, fault))
        yield pa.RecordBatch.from_pylist(out, schema)
    if turns:
        yield pa.RecordBatch.from_pylist([row()], schema)


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of whole conversations from their parts, in order."""
    for batch in batches:
        costs, audits, illegal = [], [], []
        for parts in batch.column("parts").to_pylist():
            whole = summed([Summary({(s["before"], s["after"]): (s["cost"], s["letters"]) for s in p["steps"]}, p["first"], p["last"], p["illegal"])
                            for p in parts])
            cost, letters = min(whole.best[START, end] for end in SOUND if (START, end) in whole.best)
            costs.append(cost)
            audits.append(letters)
            illegal.append(whole.illegal)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["conv_id", "illegal", "cost", "audit"])


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with ``place``, a number that ascends in each conversation, written
    once.  Long texts are compared by their beginning and a hash."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.col("turn"), blank("role"), blank("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(64)), F.xxhash64("text"), F.col("_tie")]
    rows = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(rows.drop("_tie").withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """The place, conversation, turn number, first letter of the role and first
    fault of every turn."""
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(said == "", "b").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("")
    same = F.sha2(F.to_json(F.struct("conv_id", "role", F.sha2("text", 256).alias("t"))), 256)
    rows = ordered.select("conv_id", "place", "turn", F.left("role", F.lit(1)).alias("role"), fault.alias("fault"), same.alias("same"))
    first = rows.where("fault <> 'b'").groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first.drop("n"), "same", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault"))).drop("same", "first")


def repair_report(ordered: DataFrame) -> DataFrame:
    """For each conversation of ``in_order`` turns: ``gaps`` in their numbers,
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours,
    and the ``cost`` and letters (``audit``) of its repair."""
    faults = stage(with_faults(ordered), "faults")
    kind = faults.schema["conv_id"].dataType.simpleString()
    turns = faults.select("conv_id", "place", "role", "fault").repartitionByRange("place").sortWithinPartitions("place")
    parts = turns.mapInArrow(_summaries, f"conv_id {kind}, {PART}")
    parts = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "first", "last", "illegal", "steps"))).alias("parts"))
    edits = parts.mapInArrow(_chosen, f"conv_id {kind}, illegal long, cost long, audit string").withColumnRenamed("conv_id", "_conv")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    counts = faults.groupBy("conv_id").agg(count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    numbers = faults.groupBy(F.col("conv_id").alias("_conv_"), "turn").count().groupBy("_conv_").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return (counts.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv_"))).join(edits, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's letters, which come before its turns."""
    conv, letters, at, number, last = None, "", 0, 0, ""
    for batch in batches:
        out = []

        def put(role: str | None, text: str) -> None:
            nonlocal number, last
            number += 1
            role = ROLES["a" if last == "u" else "u"] if role is None else role
            last = role[:1]
            out.append((conv, number, role, text))

        def insert() -> None:
            nonlocal at
            while letters[at:at + 1] == "I":
                put(None, "")
                at += 1

        for c, place, role, text in zip(*(x.to_pylist() for x in batch.columns)):
            if place < 0:
                conv, letters, at, number, last = c, text, 0, 0, ""
            else:
                if letters[at] != "D":
                    put(role if letters[at] == "K" else None, text)
                at += 1
            insert()
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()))],
            ["conv_id", "number", "role", "text"])


def repaired_turns(ordered: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, number (1, 2, ...), role and text.  Each
    conversation lies whole and in order in one partition, and streams through
    its task; a conversation without turns left has no rows."""
    letters = report.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = ordered.select("conv_id", "place", "role", "text").unionByName(letters)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _written, f"conv_id {kind}, number long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, schema = None, None, None
    row = lambda: pa.RecordBatch.from_pylist([{"conv_id": conv, "sha256": digest.hexdigest()}], schema)
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field(0).type), ("sha256", pa.string())])
        for c, number, role, text in zip(*(x.to_pylist() for x in batch.columns)):
            if number == 1:
                if digest:
                    yield row()
                conv, digest = c, hashlib.sha256()
            digest.update((("\n" if number > 1 else "") + f"{role}:{text}").encode())
    if digest:
        yield row()


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of ``repaired_turns``, written as lines
    of role, colon and text."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
