import hashlib

from eventide.llm import bucketdigest
from eventide.llm.bucketdigest import compare_with_next, digest, likeness


def test_each_document_meets_the_next(prose, documents, monkeypatch):
    monkeypatch.setattr(bucketdigest, "RANGE_BYTES", 20_000)  # several ranges
    got = {r.doc_id: r for r in compare_with_next(documents).collect()}
    assert sorted(got) == [i for i, _ in prose]
    texts = [t or "" for _, t in prose]
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        k = len(text) // 4
        edited = text[:len(text) - k] + following[:k]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (digest(text), digest(edited))
        assert got[i].near_next == likeness([digest(text)], [digest(following)])[0]
        assert 0 <= got[i].near_edited <= 1


def test_one_document_and_none(spark, nothing):
    alone = spark.createDataFrame([(3, "abcdefgh")], "doc_id bigint, text string")
    row = compare_with_next(alone).first()
    assert row.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and row.near_next == 1
    assert compare_with_next(nothing).count() == 0


def test_likeness_is_symmetric_and_bounded(prose):
    digests = [digest(t) for _, t in prose]
    there, back = likeness(digests, digests[::-1]), likeness(digests[::-1], digests)
    assert (there == back).all() and (likeness(digests, digests) == 1).all() and there.min() >= 0
