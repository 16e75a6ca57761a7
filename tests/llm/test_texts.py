"""Fill-in-the-middle, SentencePiece encoding and conversation repair against
plain versions.  All texts and turns are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import infill, pieces, turnrepair

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n a", "a <P> b", "x<", "x<P", "<S", "é \x0b ü\x1f\xa0z\x00", "word " * 20_000, "=" * 30_000, " " * 999 + "x", "▁a ▁"]


def made_up(n=1500, letters="ab cdeéß  \n\t.,<>PSM梦🙂①th0"):
    rng = random.Random(4)
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 50 else None, t, "clash", 7) for i, t in enumerate(made_up())]
    return spark.createDataFrame(rows + rows[3:9], "doc_id long, text string, form string, n int").repartition(4).cache()


def infilled(doc_id, text, seed=42):
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h, n = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)], len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    return doc_id, n, "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle(docs):
    out = infill.fill_in_middle(docs)
    assert Counter(map(tuple, out.collect())) == Counter(infilled(r.doc_id, r.text) for r in docs.collect())
    back = out.select("doc_id", infill.restored(F.col("output"), F.col("form")))
    assert Counter(map(tuple, back.collect())) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.isfile(MODEL), reason="needs a SentencePiece model in TOKENIZER_DIR")
def test_encoding_equals_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    encoded = pieces.encode_texts(docs, MODEL)
    got = pieces.decode_ids(encoded, MODEL).collect()
    want = [(r.doc_id, model.encode(r.text or "")) for r in docs.collect()]
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == Counter((d, tuple(i), model.decode(i)) for d, i in want)
    rng, encoder = random.Random(1), pieces.Encoder(pieces.Vocabulary.load(MODEL))
    for n in range(1, 70):
        for text in (" " * n, " " * n + "word" + " " * n, "!" * n, "-" * n + "=" * n, "\n" * n + " " * (n % 7)):
            assert encoder.encode(text) == model.encode(text)
    for _ in range(3000):  # any ids, also bytes that form no character
        ids = [rng.choice([rng.randrange(32000), rng.randrange(260)]) for _ in range(rng.randint(1, 8))]
        assert encoder.decode(ids) == model.decode(ids)


@pytest.mark.skipif(not os.path.isfile(MODEL), reason="needs a SentencePiece model in TOKENIZER_DIR")
def test_decoding_holds_the_numbers_of_one_text_at_a_time():
    encoder = pieces.Encoder(pieces.Vocabulary.load(MODEL))
    ids = pa.array([None, [], *[encoder.encode("some words of a text " * 200)] * 300, None], pa.list_(pa.int32()))
    assert encoder.decode([]) == ""  # makes the table of pieces
    tracemalloc.start()
    try:
        assert [len(t) for t in pieces.decoded(encoder, ids.slice(1))] == [0, *[21 * 200] * 300, 0]
        assert tracemalloc.get_traced_memory()[1] < 1 << 20  # as numbers, all ids take over 2 MB
    finally:
        tracemalloc.stop()


def cheapest(turns):
    """(cost, letters) by trying every edit in every state of the grammar."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        add = lambda price, letter, rest: found.append((price + rest[0], letter + rest[1])) if rest else None
        if inserted < 3:
            for role in set(follow[last]) - {"s"}:
                add(5, "I", best(i, role, inserted + 1))
        if i < len(turns):
            role, fault = turns[i]
            add(2, "D", best(i + 1, last, 0))
            if fault not in ("b", "d"):
                for want in follow[last]:
                    if want == role:
                        add(5 * (fault == "t"), "K", best(i + 1, want, 0))
                    elif want != "s":
                        add(1 + 5 * (fault == "t"), "R", best(i + 1, want, 0))
        return min(found, default=None)

    return best(0, "", 0)


def repaired(rows):
    """Report and text for one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        turns.append((role[:1], "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else ""))
        seen.add((role, text))
    cost, audit = cheapest(tuple(turns))
    lines, i, last = [], 0, ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else rows[i][1:]
        i += letter != "I"
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    faults = Counter(f for _, f in turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["b"], faults["d"], faults["t"],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit), "\n".join(lines)


def test_conversation_repair(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "One. Two", "Done."]
    talks = defaultdict(list)
    for conv in [None, *range(400)]:
        for turn in range(rng.choice([1, 2, 3, 6, 9]) if conv else 150):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            role = rng.choice(["system", None, "tool"]) if rng.random() < 0.1 or not turn and rng.random() < 0.4 else role
            text = rng.choice(texts) if rng.random() < 0.5 else f"Made up {rng.random()}."
            talks[conv] += [(None if rng.random() < 0.05 else turn + (rng.random() < 0.1), role, text)] * (1 + (rng.random() < 0.05))
    rows = [(c, *r, 1) for c, rs in talks.items() for r in rs]
    rng.shuffle(rows)
    ordered = turnrepair.in_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(3))
    report = turnrepair.repair_report(ordered).cache()
    want = {c: repaired(rs) for c, rs in talks.items()}
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {c: w[0] for c, w in want.items()}
    written = turnrepair.repaired_turns(ordered, report)
    lines = defaultdict(list)
    for r in sorted(written.collect(), key=lambda r: r.number):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: "\n".join(x) for c, x in lines.items()} == {c: w[1] for c, w in want.items() if w[1]}
    digests = {r.conv_id: r.sha256 for r in turnrepair.digests(written).collect()}
    assert digests == {c: hashlib.sha256(w[1].encode()).hexdigest() for c, w in want.items() if w[1]}
    assert turnrepair.repair_report(turnrepair.in_order(ordered.limit(0))).count() == 0
