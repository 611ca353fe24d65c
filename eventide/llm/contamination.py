"""Benchmark passages in training documents, found with FM-indexes.

Documents come in shards: the batches in which Spark hands them to a task.
Each shard gets a full-text index over its words: the Burrows-Wheeler transform
of their sequence, held in a wavelet matrix.  Benchmark phrases are searched
backwards, all at once, and their places are found through sampled suffix
positions.

A word that no benchmark phrase holds cannot be part of an occurrence, so it
only separates its neighbours, and stretches between such words that are shorter
than any phrase are left out.  This keeps the index small and loses nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import small, with_fields, with_new_text

WINDOW = 10                # words of a phrase; a shorter item is one phrase
BLOCK_BYTES = 32 << 20     # benchmark text searched at a time
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # in the text as written
_TO_WORDS = bytes(ord(" ") if b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F
                  else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The text's words, A-Z lower-cased, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class PhraseIndex:
    """FM-index of a sequence of small integers, 1 or more each."""

    STEP = 8  # every such position's suffix is sampled

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)  # the smallest symbol ends the text
        order = self._suffixes(text)
        bwt = text[order - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.levels))])
        self.size = len(text)
        self.ones, self.zeros = [], []  # ones before each place; zeros in the level
        row = bwt
        for level in reversed(range(self.levels)):
            bit = (row >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))  # a batch is far smaller than that
            self.zeros.append(len(bit) - int(bit.sum()))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        kept = order % self.STEP == 0
        self.sampled = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling."""
        n, width = len(text), 1
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
        while True:
            after = np.zeros(n, np.int64)
            after[:n - width] = rank[width:] + 1 if width < n else 0
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            width *= 2
            if rank[order[-1]] == n - 1 or width >= 2 * n:
                return order

    def _before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before each place."""
        start = np.zeros_like(place)
        for ones, zeros, level in zip(self.ones, self.zeros, reversed(range(self.levels))):
            bit = (symbol >> level) & 1 == 1
            place = np.where(bit, zeros + ones[place], place - ones[place])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return place - start

    def _symbol(self, place: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(place)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[place + 1] - ones[place]
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
            symbol = symbol * 2 + bit
        return symbol

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence of the rows of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in phrases.T[::-1]:
            known = column < 1 << self.levels
            symbol = np.where(known, column, 0)
            low, high = (np.where(known, self.first[symbol] + self._before(symbol, x), 0) for x in (low, high))
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        steps, position = np.zeros_like(place), np.full_like(place, -1)
        todo = np.arange(len(place))
        while len(todo):
            at = place[todo]
            done = self.sampled[at + 1] > self.sampled[at]
            position[todo[done]] = self.positions[self.sampled[at[done]]] + steps[todo[done]]
            todo, at = todo[~done], at[~done]
            symbol = self._symbol(at)
            place[todo] = self.first[symbol] + self._before(symbol, at)
            steps[todo] += 1
        return phrase, position


class Phrases:
    """The benchmark's phrases over numbered words (from 2; 1 stands for any other word)."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            sequence = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words(text)]
            for at in range(max(1, len(sequence) - WINDOW + 1) if sequence else 0):
                owners[tuple(sequence[at:at + WINDOW])].add(item)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(n, np.array(p, np.int64), [owners[x] for x in p]) for n, p in sorted(by_length.items())]
        self.shortest = self.groups[0][0] if self.groups else 0

    def search(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text: its number of words, the word spans to remove, and the items found."""
        number = self.numbers.get
        sizes, parts, origins = [], [], []
        base = 0
        for text in texts:
            found = words(text)
            sizes.append(len(found))
            if self.groups and len(found) >= self.shortest:
                symbols = np.array([number(w, 1) for w in found] + [1], np.int64)
                breaks = np.flatnonzero(symbols == 1)
                starts = np.concatenate([[0], breaks[:-1] + 1])
                for s, e in zip(starts[breaks - starts >= self.shortest], breaks[breaks - starts >= self.shortest]):
                    parts.append(symbols[s:e + 1])
                    origins.append(np.arange(base + s, base + e + 1))
            base += len(found) + 1
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[str]] = defaultdict(set)
        if parts:
            text, origin = np.concatenate(parts), np.concatenate(origins)
            index, present = PhraseIndex(text), np.zeros(len(self.numbers) + 2, bool)
            present[text] = True
            firsts = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
            for length, phrases, owners in self.groups:
                possible = np.arange(len(phrases))
                for column in phrases.T:  # most of a large benchmark holds some word that these texts lack
                    possible = possible[present[column[possible]]]
                which, position = index.find(phrases[possible])
                which = possible[which]
                at = origin[position]
                doc = np.searchsorted(firsts, at, "right") - 1
                for d, start, w in zip(doc.tolist(), (at - firsts[doc]).tolist(), which.tolist()):
                    spans[d].append((start, start + length))
                    items[d] |= owners[w]
        return [(n, merge(spans[i]) if i in spans else [], items.get(i, set())) for i, n in enumerate(sizes)]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what lies between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join(kept) + text[at:]


def find_passages(docs: DataFrame, benchmark: DataFrame, cut: bool = False) -> DataFrame:
    """Add to ``docs``, by its ``text``, what it shares with ``benchmark`` (``item_id``, ``text``).

    New columns (replacing any of those names): ``n_words``; ``spans``, the
    merged word spans to remove; ``items``, the ids as text of items with a phrase in
    the document.  Null texts have no words and match nothing.  An item without
    an id still marks words.  A large benchmark is searched in blocks.  With ``cut``
    the words found are cut out of ``text``.
    """
    added = ("n_words", "spans", "items")
    docs = docs.drop(*added)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))  # equal texts of many items are spread
    types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
    schema = with_fields(docs, "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>")
    names, text_at = docs.columns, docs.columns.index("text")

    def searcher(shared, first: bool, last: bool):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(shared.value)
            for batch in small(batches, 2000):
                found = phrases.search(batch.column(text_at).to_pylist())
                n, spans, items = [x[0] for x in found], [x[1] for x in found], [x[2] for x in found]
                if not first:
                    spans = [merge(a + [(s["start"], s["end"]) for s in b])
                             for a, b in zip(spans, batch.column(len(names) + 1).to_pylist())]
                    items = [a.union(b) for a, b in zip(items, batch.column(len(names) + 2).to_pylist())]
                columns = list(batch.columns[:len(names)])
                if cut and last and any(spans):
                    columns[text_at] = pa.array([cut_words(t, s) if s else t for t, s in zip(
                        columns[text_at].to_pylist(), spans)], pa.string())
                spans = [[{"start": s, "end": e} for s, e in x] for x in spans]
                items = [sorted(i for i in x if i is not None) for x in items]
                yield pa.record_batch([*columns, *map(pa.array, (n, spans, items), types)],
                                      [*names, *added])
        return search

    out = docs
    for b in range(blocks):
        items = [(r[0], r[1]) for r in benchmark.where(F.col("text").isNotNull() & (block == b))
                 .select(F.col("item_id").cast("string"), "text").collect()]
        out = out.mapInArrow(searcher(docs.sparkSession.sparkContext.broadcast(items), b == 0, b == blocks - 1), schema)
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; clean documents and other columns stay as they are."""
    return with_new_text(docs, lambda texts: find_passages(texts, benchmark, cut=True))
