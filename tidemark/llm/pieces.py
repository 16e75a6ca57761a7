"""SentencePiece byte-pair encoding of whole texts, and its decoding.

The merging rule joins neighbours by score until none is left.  The same
pieces come out without merging a whole text: a row of pieces is the encoding
exactly if every two neighbours in it, merged on their own, stay those two.
So the encoder walks through a text, takes the longest piece that starts at
each place (found by one Aho-Corasick pass), and falls back to a shorter one,
or to the piece before, where neighbours don't fit or the place behind was
found to lead nowhere.  Which neighbours fit is found by merging them, once.

Texts are cut where no piece crosses: before a blank that follows a word, and
around characters that stand in no longer piece.  What lies between repeats
often, so each task keeps the encodings of short parts.

Null and empty texts have no ids.  Texts of any length are encoded whole, with
memory for about 20 times the longest text.  Equal texts get equal ids.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLANK = "▁"  # stands for a space in pieces
CACHED, LONGEST = 1 << 19, 64  # parts of a text kept in a task, and their most characters
PROBE = " ﬁ  x① "
ROWS = 64  # texts whose ids a task holds at once
NEVER = float("-inf")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("tidemark-each-byte", _each_byte)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; ``kinds`` has n for ordinary ones, b for the 256 bytes, u
    for the unknown one and c for control marks, which no text produces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """The vocabulary of a byte-pair model that takes texts as they are,
        puts a blank before them and spells unknown characters in bytes."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        kind = lambda i: ("b" if model.is_byte(i) else "u" if model.is_unknown(i)
                          else "c" if model.is_control(i) or model.is_unused(i) else "n")
        kinds = "".join(map(kind, range(n)))
        if kinds.count("b") != 256 or model.decode(model.encode(PROBE)) != PROBE:
            raise ValueError(f"{path}: needs byte pieces and no text normalization")
        return Vocabulary(tuple(map(model.id_to_piece, range(n))), tuple(map(model.get_score, range(n))), kinds)


class Known(dict):
    """Encodings of the short parts met so far; others are found on demand."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, part: str) -> tuple[int, ...]:
        found = self.find(part)
        if len(part) <= LONGEST:
            self[part] = found
        return found


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        usual = [i for i, k in enumerate(vocabulary.kinds) if k == "n"]
        self.score = {vocabulary.pieces[i]: vocabulary.scores[i] for i in usual}
        self.byte = [i for i, k in enumerate(vocabulary.kinds) if k == "b"]
        self.ids = {vocabulary.pieces[i]: (i,) for i in usual}
        joined = {c for piece in self.score if len(piece) > 1 for c in piece}
        for c in joined - self.ids.keys():  # characters known only inside longer pieces
            self.ids[c] = self._spelled(c)
        self.texts = list(self.ids)
        self.before = [len(t) - 1 for t in self.texts]  # characters before the last one
        self.spelling = list(self.ids.values())
        number = {t: i for i, t in enumerate(self.texts)}
        self.shorter = [next((number[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in number), -1) for t in self.texts]
        self.found = ahocorasick.Automaton()
        for text, i in number.items():
            self.found.add_word(text, i)
        self.found.make_automaton()
        inside = re.escape("".join(sorted(joined - {BLANK})))
        crossing = any(BLANK in piece.lstrip(BLANK) for piece in self.score)
        self.parts = re.compile(f"[{BLANK}{inside}]+|." if crossing else f"{BLANK}*[{inside}]+|{BLANK}+|.", re.S)
        self.fits: dict[tuple[int, int], bool] = {}
        self.known = Known(self._part)

    def _spelled(self, text: str) -> tuple[int, ...]:
        return tuple(self.byte[b] for b in text.encode())

    def merged(self, text: str) -> list[str]:
        """The merging rule itself: join the best-scored neighbours, leftmost first."""
        parts, score = list(text), self.score.get
        joins = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > NEVER:
            i = joins.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether a piece can follow another; -1 is the start of the part."""
        texts = [self.texts[i] for i in pair if i >= 0]
        if len(self.fits) > CACHED:
            self.fits.clear()
        fits = self.fits[pair] = self.merged("".join(texts)) == texts
        return fits

    def _walk(self, text: str) -> tuple[int, ...]:
        size, before, shorter, fits = len(text), self.before, self.shorter, self.fits
        longest = [-1] * (size + 1)
        for end, piece in self.found.iter(text):  # ends ascend, so the last one found from a place is the longest
            longest[end - before[piece]] = piece
        failed = bytearray(size // 8 + 1)
        taken, at, last, piece = [], 0, -1, longest[0]
        while at < size:
            while piece >= 0:
                end = at + before[piece] + 1
                if not failed[end >> 3] >> (end & 7) & 1:
                    pair = last, piece
                    if fits[pair] if pair in fits else self._fit(pair):
                        break
                piece = shorter[piece]
            if piece >= 0:
                taken.append(piece)
                at, last, piece = end, piece, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= before[piece] + 1
                last = taken[-1] if taken else -1
        return tuple(chain.from_iterable(map(self.spelling.__getitem__, taken)))

    def _part(self, text: str) -> tuple[int, ...]:
        return self.ids.get(text) or self._spelled(text) if len(text) == 1 else self._walk(text)

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if len(self.known) > CACHED:
            self.known.clear()
        parts = self.parts.findall(BLANK + text.replace(" ", BLANK))
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))

    @cached_property
    def _surface(self) -> list[bytes]:
        pieces, kinds = self.vocabulary.pieces, self.vocabulary.kinds
        byte = {i: bytes([b]) for b, i in enumerate(self.byte)}
        return [p.replace(BLANK, " ").encode() if k == "n" else byte.get(i, " ⁇ ".encode() if k == "u" else b"")
                for i, (p, k) in enumerate(zip(pieces, kinds))]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids.  The blank before a text is dropped, and bytes
        that form no character each become U+FFFD."""
        text = b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "tidemark-each-byte")
        first = next((i for i in ids if self.vocabulary.kinds[i] != "c"), None)
        return text[1:] if first is not None and self.vocabulary.pieces[first].startswith(BLANK) else text


def decoded(encoder: Encoder, ids: pa.ListArray) -> Iterator[str]:
    """The text of each list of ids (null: empty), with one list at a time as
    Python numbers."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    start = 0
    for end in np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64).tolist():
        yield encoder.decode(flat[start:end].tolist())
        start = end


@lru_cache(1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder; later tasks go on with what it has found."""
    return Encoder(vocabulary)


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column of every row with ``ids``, its text's piece ids.  Other
    columns are left out.  The vocabulary travels with the job, so the model
    file is read on the driver only."""
    vocabulary = Vocabulary.load(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                part = batch.slice(row, ROWS)
                ids = pa.array([encoder.encode(t) for t in part.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_column, "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the ids (null: empty), to each row."""
    vocabulary = Vocabulary.load(model)
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            texts = pa.array(decoded(encoder, batch.column(batch.schema.get_field_index(ids_column))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)
