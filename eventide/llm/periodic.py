"""Stretches of words that repeat with a period: loops, stuck pages, counting spam.

A run is a stretch whose words are equal one period apart, and that no neighbouring
word extends.  Runs are found with an enhanced suffix array: the sorted suffixes, their
ranks, and the lengths of their common prefixes (LCP).  The suffixes of an LCP interval
share their first ``d`` words.  If two of them start ``d`` words apart, those words stand there
twice in a row: a square of period ``d``.  For every interval it is enough to test the suffixes
of its smaller children against ranks ``d`` words before and after.  Each square that ends where
its period breaks is then moved back word by word as long as it stays one, which gives its run.

A run of ``e`` periods repeats each pair of neighbouring words ``e - 1`` times, so words
in rarer pairs only separate the stretches that the array is built over.  That
loses no run and leaves little of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.tables import small, with_fields

LEAST_WORDS, LEAST_PERIODS = 6, 4


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes, their ranks, and the LCP of each with the one before it (0 for the first)."""
    n = len(text)
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    while True:
        rank, width = ranks[-1].astype(np.int64), 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int32)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        ranks.append(new)
        if new[order[-1]] == n - 1:
            break
    # Ranks at each width compare that many words at once.
    lcp = np.zeros(n, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        a, b = order[:-1] + lcp[1:], order[1:] + lcp[1:]
        inside = np.maximum(a, b) + (1 << level) <= n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        lcp[1:] += same * (1 << level)
    return order, ranks[-1], lcp


def smaller_children(lcp: np.ndarray) -> np.ndarray:
    """(depth, first, last, child's first, child's last) of all but the largest child of each LCP interval."""
    rows = []
    open_ = [[0, 0, [0]]]  # depth, first rank, firsts of the children so far
    for at, depth in enumerate([*lcp[1:].tolist(), -1], 1):
        first = at - 1
        while open_ and open_[-1][0] > depth:
            d, first, children = open_.pop()
            bounds = [*children, at]
            largest = max(range(len(children)), key=lambda c: bounds[c + 1] - bounds[c])
            rows += [(d, first, at - 1, bounds[c], bounds[c + 1] - 1) for c in range(len(children)) if d and c != largest]
        if open_ and open_[-1][0] == depth:
            open_[-1][2].append(at)
        elif depth >= 0:
            open_.append([depth, first, [first, at]])
    return np.array(rows, np.int64).reshape(-1, 5)


def squares(text: np.ndarray) -> np.ndarray:
    """(end, period) of every square after which its period breaks, each once, in order."""
    order, rank, lcp = suffix_array(text)
    depth, first, last, low, high = smaller_children(lcp).T
    size = high - low + 1
    row = np.repeat(np.arange(len(size)), size)
    start = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)]
    found = []
    for step in (1, -1):
        other = start + step * depth[row]
        inside = (other >= 0) & (other < len(text))
        r, o = row[inside], rank[other[inside]]
        hit = (first[r] <= o) & (o <= last[r]) & ((o < low[r]) | (o > high[r]))
        begin = np.minimum(start[inside], other[inside])[hit]
        found.append(np.stack([begin + 2 * depth[r[hit]], depth[r[hit]]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _reaches_back(text: np.ndarray, end: int, period: int) -> int:
    """Where the stretch that ends at ``end`` and has this period begins."""
    start, step = end - 2 * period, 16
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(text[low:start] != text[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 4 * step
    return start


def _runs_in(text: np.ndarray, words: int, periods: int) -> list[tuple[int, int, int]]:
    runs, ended, here = [], -1, []
    for end, period in squares(text).tolist():
        if end != ended:
            ended, here = end, []
        # A multiple of a period is none of its own.
        if any(period % p == 0 and start <= end - 2 * period for start, p in here):
            continue
        start = _reaches_back(text, end, period)
        here.append((start, period))
        if end - start >= max(words, periods * period):
            runs.append((start, end - start, period))
    return runs


def find_runs(numbers: np.ndarray, words: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least so many words and periods, in order."""
    n = len(numbers)
    if n < max(words, periods):
        return []
    pairs = numbers[:-1] * (int(numbers.max()) + 1) + numbers[1:]
    which, count = np.unique(pairs, return_inverse=True, return_counts=True)[1:]
    often = np.concatenate([[False], count[which] >= periods - 1, [False]])
    edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)  # pairs from, to
    edges = edges[edges[:, 1] - edges[:, 0] >= max(words, periods) - 1]
    if not len(edges):
        return []
    # The stretches in a row, with a number of its own after each.
    parts, origins = [], []
    for i, (first, last) in enumerate(edges.tolist()):
        parts += [numbers[first:last + 1], [-1 - i]]
        origins.append(np.arange(first, last + 2))
    origin = np.concatenate(origins)
    return sorted((int(origin[start]), length, period) for start, length, period in _runs_in(np.concatenate(parts), words, periods))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~gone).tolist()]


def drop_repetition(docs: DataFrame, words: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """``docs`` with every run of words in ``text`` reduced to its first period.

    Words are separated by ASCII white space, and kept ones are joined by one space.
    A run has at least ``words`` words and ``periods`` (2 or more) periods, the last of which may be
    incomplete beyond that.  New column (replacing one of that name): ``runs``, a list of (start, length,
    period), by start, then period; ``start`` is a word number from 0.  Null texts become empty, with no runs.
    """
    docs = docs.drop("runs")
    schema = with_fields(docs, "runs array<struct<start:bigint,length:bigint,period:bigint>>")
    text_at = docs.columns.index("text")
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, found = [], []
            for text in batch.column(text_at):
                tokens = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                number = dict(zip(dict.fromkeys(tokens), range(len(tokens))))
                runs = find_runs(np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens)), words, periods)
                texts.append(b" ".join(collapse(tokens, runs)).decode("utf-8", "surrogatepass"))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            columns = list(batch.columns)
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(found, kind)], schema.names)

    return docs.mapInArrow(run, schema)
