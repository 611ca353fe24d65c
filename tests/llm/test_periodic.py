import random

import numpy as np
import pytest

from eventide.llm.periodic import drop_repetition, find_runs


def runs_by_hand(words, least=6, periods=4):
    """Every period is tried at every place."""
    n, found = len(words), {}
    for period in range(1, n // periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, periods * period):
                found.setdefault((start, end + period - start), period)  # its smallest period came first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_are_those_found_by_hand(letters):
    rng = random.Random(letters)
    for _ in range(250):
        words = rng.choices(range(letters), k=rng.randint(1, 60))
        if rng.random() < 0.6:
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:at] = (words[at:at + period] or [0]) * rng.randint(2, 7)
        for periods in (2, 4):
            assert find_runs(np.array(words), 6, periods) == runs_by_hand(words, 6, periods)


def test_a_long_loop_with_a_fault_in_it():
    loop = list(range(700)) * 90
    loop[40_000] = -5
    assert find_runs(np.array(loop) + 5) == [(0, 40_000, 700), (40_001, 22_999, 700)]
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_keeps_the_first_period(spark):
    rows = [(1, "so a\tb a b \n a b a b a end", 1), (2, "x x x x x", 2), (3, "x x x x x x", 3), (4, None, 4), (5, " ", 5), (None, "é é é é é é É", 6)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, runs int")
    got = drop_repetition(docs)
    assert got.columns == ["doc_id", "text", "runs"]
    got = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in got.collect()}
    assert got == {1: ("so a b end", [(1, 9, 2)]), 2: ("x x x x x", []), 3: ("x", [(0, 6, 1)]), 4: ("", []), 5: ("", []),
                   None: ("é É", [(0, 6, 1)])}


def test_no_rows(nothing):
    assert drop_repetition(nothing).count() == 0
