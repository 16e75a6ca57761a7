"""Plain-Python versions of what the corpus operators compute, for small tables."""

import collections
import hashlib
import re

BLANK = "[\x20\x09-\x0d]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return [w for w in re.split(BLANK, text or "") if w]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def measures(text):
    """Words, characters in them, symbols, repeated lines, words in repeated three-word windows."""
    w, filled = words(text), [x for x in (text or "").split("\n") if words(x)]
    seen, covered = collections.Counter(zip(w, w[1:], w[2:])), set()
    for i in range(len(w) - 2):
        if seen[tuple(w[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(covered)


def linked(docs, k=4, percent=85):
    """(doc_id, set size, smallest linked id) for each document."""
    sets, where, parent = [], collections.defaultdict(list), list(range(len(docs)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (_, text) in enumerate(docs):
        w = words(lower(text))
        s = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
        for j, n in collections.Counter(j for x in s for j in where[x]).items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                parent[root(i)] = root(j)
        for x in s:
            where[x].append(i)
        sets.append(s)
    least = {}
    for i, (d, _) in enumerate(docs):
        least[root(i)] = min((x for x in (least.get(root(i)), d) if x is not None), default=None)
    return [(d, len(sets[i]), least[root(i)]) for i, (d, _) in enumerate(docs)]


def contaminated(docs, items, size=10):
    """(doc_id, words, words hit, items) for each document."""
    windows, out = collections.defaultdict(set), []
    for i, text in items:
        w = terms(text)
        n = min(len(w), size)
        for j in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[j:j + n])].add(i)
    for d, text in docs:
        w, hit, found = terms(text), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found |= windows[tuple(w[j:j + n])]
        out.append((d, len(w), len(hit), len(found - {None})))
    return out


def unrepeated(docs, length=200):
    """(doc_id, bytes, removed, runs, digest of the rest) for each document."""
    texts = [(d, (t or "").encode()) for d, t in docs]
    seen, out = collections.Counter(b[i:i + length] for _, b in texts for i in range(len(b) - length + 1)), []
    for d, b in texts:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((d, len(b), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()))
    return out


def walk(key, shards):
    """The published jump consistent hash."""
    last, there = -1, 0
    while there < shards:
        last, key = there, (key * 2862933555777941757 + 1) % 2 ** 64
        there = int((last + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return last
