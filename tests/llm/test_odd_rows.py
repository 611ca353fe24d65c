"""Rows without an id, rows that share one, whole rows twice, and columns named like results."""

import hashlib
import random
from collections import Counter

import pytest

from eventide.llm import bucketdigest, contamination, packing, passages, pii, quality, sharding, simhash, templates, warc
from eventide.llm.tables import stored


def made_up_text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


A, B, C, D = map(made_up_text, range(4))
ROWS = [(None, A), (None, A), (None, B), (None, None), (5, A), (5, C), (5, C), (6, D), (6, f"{D} end"), (7, None), (None, "")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, 9, 9, "x") for i, t in ROWS],
                                 "doc_id bigint, text string, n_words int, simhash int, spans string").repartition(3)


def test_passages_judge_each_row_by_its_own_text(rows):
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in passages.repeated_passages(rows).collect())
    repeated = {A, C, D}
    want = Counter((i, len((t or "").split()), 60 if t in repeated or (t or "").startswith(D) else 0) for i, t in ROWS)
    assert got == want


def test_near_duplicates_keep_rows_without_an_id(rows):
    assert simhash.near_duplicates(rows).count() == len(ROWS)
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    assert got == Counter(r for r in ROWS if r[0] in (None, 5, 6, 7))


def test_digests_follow_the_order_of_ids_then_texts(rows):
    order = sorted(((i, t or "") for i, t in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = Counter((i, hashlib.sha256(bucketdigest.edit(t, order[(n + 1) % len(order)][1]).encode()).hexdigest())
                   for n, (i, t) in enumerate(order))
    assert Counter((r.doc_id, r.edited_sha256) for r in bucketdigest.compare_with_next(rows).collect()) == want


def test_archives_hold_every_capture(spark, scratch_dir):
    pages = [(2, "x.org", "one"), (5, "x.org", "one"), (5, "x.org", "one"), (5, "x.org", "two"), (None, "x.org", "one"),
             (None, None, None), (2, "y.org", "one")]
    captures = spark.createDataFrame(pages, "capture_id bigint, url string, payload string")
    places = warc.write_archives(captures, scratch_dir)
    directory = warc.write_index(places, scratch_dir)
    found = warc.fetch(warc.locate(places.select("url_key").distinct(), scratch_dir, directory), scratch_dir).collect()
    got = Counter((r.capture_id, r.refers_to, bytes(r.payload).decode() if r.payload is not None else None) for r in found)
    assert got == Counter([(2, None, "one"), (2, None, "one"), (5, 2, None), (5, 2, None), (5, None, "two"),
                           (None, None, "one"), (None, None, "")])


def test_row_by_row_operators_keep_every_row(spark, rows):
    benchmark = spark.createDataFrame([(1, C), (None, None)], "item_id bigint, text string")
    found = contamination.find_passages(rows, benchmark).collect()
    assert Counter((r.doc_id, len(r["items"])) for r in found) == Counter((i, int(t == C)) for i, t in ROWS)
    assert Counter(r.doc_id for r in pii.find_personal_data(rows).collect()) == Counter(i for i, _ in ROWS)
    assert Counter((r.doc_id, r.text) for r in templates.drop_boilerplate(rows).collect()) == Counter(ROWS)
    labels = spark.createDataFrame([(5, 1), (None, 0), (6, 0), (6, None)], "doc_id bigint, quality int")
    described = stored(quality.describe(rows), "test-rows")
    scores = quality.score(described, quality.fit(described, labels)).collect()
    assert Counter(r.doc_id for r in scores) == Counter(i for i, _ in ROWS)


def test_places_without_ids(spark):
    items = spark.createDataFrame([(None, 700)] * 3 + [(1, 600)] * 2, "doc_id bigint, length bigint")
    placed = packing.pack(stored(items, "test-rows")).collect()
    assert len({(r.sequence_id, r.offset) for r in placed}) == 5
    records = items.selectExpr("doc_id", "length as size", "cast(null as bigint) as key")
    placed = sharding.assign_shards(stored(records, "test-rows"), 2, "key", "size", "doc_id").collect()
    assert len({(r.shard, r.slot) for r in placed}) == 5
