"""Documents rearranged for fill-in-the-middle training.

A document is cut into a prefix, a middle and a suffix at line ends, and the
middle is moved to the end, so that a model learns to write it from both sides.

The text stays in UTF-8.  It is divided into blocks of fixed size, and a Fenwick
tree over the blocks stores how many lines end, and how many characters start, in
each.  Descending the tree by powers of two finds the block in which a given line
ends; only that block is then searched for the place.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import small, with_fields

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class LineTree:
    """Lines and characters of a UTF-8 text by block."""

    def __init__(self, data: bytes):
        self.data = data
        text = np.frombuffer(data, np.uint8)
        starts = np.arange(0, max(1, len(data)), BLOCK)
        self.lines = self._tree(text == 10, starts)
        self.chars = self._tree((text & 0xC0) != 0x80, starts)  # all but continuation bytes
        self.n_lines = self._before(self.lines, len(starts)) + (len(data) > 0 and data[-1] != 10)

    @staticmethod
    def _tree(marks: np.ndarray, starts: np.ndarray) -> list[int]:
        tree = [0, *(np.add.reduceat(marks, starts, dtype=np.int64).tolist() if len(marks) else [0])]
        for i in range(1, len(tree)):
            parent = i + (i & -i)
            if parent < len(tree):
                tree[parent] += tree[i]
        return tree

    @staticmethod
    def _before(tree: list[int], blocks: int) -> int:
        total = 0
        while blocks:
            total += tree[blocks]
            blocks &= blocks - 1
        return total

    def end_of(self, line: int) -> int:
        """The byte after the first ``line`` lines."""
        if line == 0:
            return 0
        block, left, step = 0, line, 1 << (len(self.lines) - 1).bit_length()
        while step:
            if block + step < len(self.lines) and self.lines[block + step] < left:
                block += step
                left -= self.lines[block]
            step >>= 1
        at = BLOCK * block - 1
        for _ in range(left):
            at = self.data.find(b"\n", at + 1)
            if at < 0:  # the last line has no line break
                return len(self.data)
        return at + 1

    def chars_before(self, place: int) -> int:
        """How many characters start before a byte."""
        block = place // BLOCK
        rest = np.frombuffer(self.data, np.uint8)[BLOCK * block:place]
        return self._before(self.chars, block) + int(np.count_nonzero((rest & 0xC0) != 0x80))


def rearrange(text: str, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple[str, str, int, int | None, int | None]:
    """(form, output, lines, characters of the prefix, of the middle) of one text."""
    data = text.encode("utf-8", "surrogatepass")
    tree = LineTree(data)
    n = tree.n_lines
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", text, n, None, None
    first, last = (tree.end_of(line) for line in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:first], data[first:last], data[last:]))
    before = tree.chars_before(first)
    sizes = before, tree.chars_before(last) - before
    if draws[3] % 100 < suffix_first:
        return "spm", "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)), n, *sizes
    return "psm", "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)), n, *sizes


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with ``text`` rearranged, and how.

    ``rate`` percent of the documents are rearranged, and ``suffix_first`` percent of
    those begin with the suffix; a hash of ``seed`` and ``doc_id`` decides, and draws the
    cuts, so a repeated run gives the same.  New columns (replacing any of those names):
    ``form`` (``psm``, ``spm`` or ``plain``), ``n_lines``, ``prefix_chars`` and
    ``middle_chars`` (null if plain).  A text that is empty or holds one of the marks stays
    plain.  Null texts become empty.  Rows that share an id share their draws, as do those without one.
    """
    added = "form string, n_lines bigint, prefix_chars bigint, middle_chars bigint"
    docs = docs.drop("form", "n_lines", "prefix_chars", "middle_chars")
    schema = with_fields(docs, added)
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for doc_id, text in zip(batch.column(id_at).to_pylist(), batch.column(text_at)):
                key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
                rows.append(rearrange(text.as_py() or "", struct.unpack(">4I", hashlib.sha256(key).digest()[:16]), rate, suffix_first))
            if rows:
                form, text, *numbers = zip(*rows)
                columns = list(batch.columns)
                columns[text_at] = pa.array(text, pa.string())
                yield pa.record_batch([*columns, pa.array(form), *(pa.array(c, pa.int64()) for c in numbers)], schema.names)

    return docs.mapInArrow(run, schema)


def restored(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    before = lambda mark: F.substring_index(text, mark, 1)
    after = lambda part, mark: F.substring_index(part, mark, -1)
    middle = after(text, MIDDLE)
    psm = F.concat(after(before(SUFFIX), PREFIX), middle, after(before(MIDDLE), SUFFIX))
    spm = F.concat(after(before(MIDDLE), PREFIX), middle, after(before(PREFIX), SUFFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
