import re

import numpy as np

from eventide.llm import contamination
from eventide.llm.contamination import WINDOW, PhraseIndex, find_passages, remove_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = {}
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            seq = split(passage)
            for s in range(max(1, len(seq) - WINDOW + 1) if seq else 0):
                part = seq[s:s + WINDOW]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(str(item))
        out[i] = len(words), hit, sorted(found)
    return out


def items_of(prose):
    texts = dict(prose)
    return [(10, " ".join(texts[100].split()[3:30])), (2, texts[60]), (3, "zz not there"), (4, "one TWO one"), (5, None),
            (6, ""), (7, texts[121][:200].upper()), (7, texts[121][:200]), (None, "x x x")]


def test_matches_brute_force_and_leaves_clean_documents(spark, prose, documents):
    items = items_of(prose)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = expected(prose, items)
    got = find_passages(documents, benchmark).collect()
    assert len(got) == len(prose)
    for r in got:
        n, hit, found = want[r.doc_id]
        assert r.n_words == n and {w for s in r.spans for w in range(s.start, s.end)} == hit
        assert r["items"] == [x for x in found if x != "None"]
    for r in remove_passages(documents, benchmark).collect():
        n, hit, _ = want[r.doc_id]
        text = dict(prose)[r.doc_id]
        assert r.text == text if not hit else split(r.text) == [w for p, w in enumerate(split(text)) if p not in hit]


def test_a_large_benchmark_is_searched_in_blocks(spark, prose, documents, monkeypatch):
    items = items_of(prose) + [(i, "one TWO one") for i in range(20, 60)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = {r.doc_id: r for r in find_passages(documents, benchmark).collect()}
    cut = {r.doc_id: r.text for r in remove_passages(documents, benchmark).collect()}
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 300)
    assert {r.doc_id: r for r in find_passages(documents, benchmark).collect()} == whole
    assert {r.doc_id: r.text for r in remove_passages(documents, benchmark).collect()} == cut
    assert any(r.spans for r in whole.values())


def test_index_finds_all_places():
    text = np.random.default_rng(1).integers(1, 4, 500)
    phrases = np.array([[1, 2, 3], [3, 3, 3], [9, 9, 9], [1, 1, 2]])
    which, where = PhraseIndex(text).find(phrases)
    want = {(p, i) for p in range(4) for i in range(498) if (text[i:i + 3] == phrases[p]).all()}
    assert set(zip(which.tolist(), where.tolist())) == want and len(which) == len(want)


def test_empty_tables(spark, documents, nothing):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(nothing, empty).count() == 0
    assert find_passages(documents, empty).where("size(spans) > 0").count() == 0


def test_columns_named_like_results_stay(spark):
    docs = spark.createDataFrame([(1, "kept one two three", 5, "x", "y"), (2, None, 6, "x", "y")], "doc_id long, text string, n_words int, spans string, items string")
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    got = remove_passages(docs, benchmark)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "kept ", 5, "x", "y"), (2, None, 6, "x", "y")]
