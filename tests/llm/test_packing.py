import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.packing import default_tokenizer, pack, plan_sequences, tokenize
from eventide.llm.tables import stored

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")


def check_full(rows):
    """Rows (sequence, offset, length) fill each sequence from 0 without gaps."""
    by = defaultdict(list)
    for sequence, offset, length in rows:
        by[sequence].append((offset, length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
    return {s: sum(n for _, n in p) for s, p in by.items()}


@needs_tokenizer
def test_round_trip_through_sequences(prose, documents):
    capacity = 100
    packed = pack(stored(tokenize(documents, default_tokenizer(), capacity), "test-pieces"), capacity).collect()
    assert max(check_full((r.sequence_id, r.offset, r.length) for r in packed).values()) <= capacity
    texts = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts[r.doc_id])
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    encode = Tokenizer.from_file(default_tokenizer()).encode
    assert texts == {i: encode(t or "", add_special_tokens=False).ids + [0] for i, t in prose}


def test_uses_few_sequences(spark):
    rng = random.Random(1)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)] + [700] * 900
    items = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "id int, length int, offset string")
    rows = pack(items).collect()
    assert Counter(r.length for r in rows) == Counter(lengths) and len({r.id for r in rows}) == len(lengths)
    sizes = check_full((r.sequence_id, r.offset, r.length) for r in rows)
    assert max(sizes.values()) <= 2048
    assert len(sizes) <= 1.01 * sum(lengths) / 2048 + 1


def test_large_items_share_a_sequence_at_most_twice():
    runs = plan_sequences({700: 5, 1000: 2, 1300: 1, 200: 3}, 2048)
    assert sorted(r[0] for r in runs if r[0] == 700 and r[3] > 2) == []


def test_empty_table_and_bad_lengths(spark):
    assert pack(spark.createDataFrame([], "length int")).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(0,)], "length int"))
