import hashlib
from collections import Counter

import numpy as np
import pytest

from eventide.llm.passages import WINDOW, least_places, repeated_passages


def expected(prose):
    split = {i: (t or "").encode().split() for i, t in prose}
    count = Counter(tuple(w[s:s + WINDOW]) for w in split.values() for s in range(len(w) - WINDOW + 1))
    out = []
    for i, w in split.items():
        gone = {p for s in range(len(w) - WINDOW + 1) if count[tuple(w[s:s + WINDOW])] > 1 for p in range(s, s + WINDOW)}
        kept = b" ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removes_every_word_of_recurring_windows(prose, documents):
    got = repeated_passages(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == expected(prose)


def test_empty_table(nothing):
    assert repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("span,n", [(28, 28), (28, 70_000), (16, 90), (1, 5)])
def test_least_places_are_those_of_every_window(span, n):
    hashes = np.random.default_rng(span).integers(0, 1 << 63, n).astype(np.uint64)
    hashes[n // 2:] = hashes[:n - n // 2]  # ties
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
    assert least_places(hashes, span).tolist() == sorted(set((windows.argmin(axis=1) + np.arange(len(windows))).tolist()))
