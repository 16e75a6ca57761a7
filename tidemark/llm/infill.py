"""Fill-in-the-middle training texts: a part of each text is moved to its end.

A text is cut into units (a word with the blanks before it).  Two places
between units, drawn from a hash of the row's id, part it into prefix, middle
and suffix, and marks tell the pieces apart in the new order:

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle

The rest of the rows stay plain, as do empty texts and those that hold a mark.

All rows of a batch are cut and joined at once as Arrow columns: the units of
all texts lie in one list array, each with the number of its row and its place
in it, and every piece is the join of the units of its role.

Null texts count as empty.  Rows with equal ids are cut at the same share of
their units.  Every text is taken whole; memory is about 25 times the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
EDGE = b"\xff"  # never part of UTF-8 text
SLAB = 1 << 21  # bytes of text cut at once


def draw(seed: int, id_column: str, number: int) -> Column:
    """One of the unsigned 32-bit numbers that a row's id stands for."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _rest(value: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def _pieces(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, rb"\0" + EDGE), EDGE)
    counts = pc.subtract(pc.list_value_length(units), 1)  # nothing follows the last edge
    limit = pc.add(counts, 1).cast(pa.int64())
    first, second = _rest(first, limit), _rest(second, limit)
    begin, end = pc.min_element_wise(first, second), pc.max_element_wise(first, second)
    rows, flat = pc.list_parent_indices(units), units.flatten()
    starts = pc.subtract(pc.cumulative_sum(limit), limit)
    numbers = pc.subtract(pc.cumulative_sum(pa.repeat(pa.scalar(1, pa.int64()), len(flat))), 1)
    place = pc.subtract(numbers, starts.take(rows))
    early, late = pc.less(place, begin.take(rows)), pc.greater_equal(place, end.take(rows))
    found = []
    for role, size in ((early, begin), (pc.invert(pc.or_(early, late)), pc.subtract(end, begin)), (late, pc.subtract(limit, end))):
        ends = pc.cumulative_sum(size).cast(pa.int32())
        lists = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), flat.filter(role))
        found.append(pc.binary_join(lists, b""))
    return counts, found


def _rewritten(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
    counts, (prefix, middle, suffix) = _pieces(texts, batch.column("h1"), batch.column("h2"))
    marked = pc.match_substring_regex(texts, b"<[PSM]>")
    form = pc.if_else(pc.or_(marked, pc.equal(counts, 0)), "plain", batch.column("form"))
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    join = lambda *parts: pc.binary_join_element_wise(*parts, b"")
    output = pc.case_when(pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
                          join(p, prefix, s, suffix, m, middle), join(s, suffix, p, prefix, m, middle), texts)
    size = lambda part: pc.if_else(pc.equal(form, "plain"), None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64()))
    return pa.RecordBatch.from_arrays([batch.column("id"), counts.cast(pa.int64()), form, size(prefix), size(middle), output.cast(pa.string())],
                                      ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        each = max(1, batch.num_rows * SLAB // max(SLAB, batch.nbytes))
        for row in range(0, batch.num_rows, each):
            yield _rewritten(batch.slice(row, each))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every row with ``n`` (units), ``form`` (plain, psm or spm),
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    ``percent`` of the rows are rewritten, ``spm_percent`` of those as spm.
    Other columns are left out."""
    h1, h2, h3, h4 = (draw(seed, id_column, i) for i in range(1, 5))
    form = F.when(h3 % 100 >= percent, "plain").when(h4 % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                       h1.alias("h1"), h2.alias("h2"), form.alias("form"))
    kind = docs.schema[id_column].dataType.simpleString()
    out = rows.mapInArrow(_run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def piece(mark: str) -> Column:
        return F.substring_index(F.substring_index(F.substring_index(F.substring_index(
            output, mark, -1), PREFIX, 1), SUFFIX, 1), MIDDLE, 1)

    return F.when(form == "plain", output).otherwise(F.concat(piece(PREFIX), piece(MIDDLE), piece(SUFFIX)))
