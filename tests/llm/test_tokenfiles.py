import os

import numpy as np
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from eventide.llm import tokenfiles
from eventide.llm.tokens import TokenIds, default_tokenizer


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()


@pytest.fixture()
def small_files(monkeypatch):
    monkeypatch.setattr(tokenfiles, "FRAME_IDS", 500)
    monkeypatch.setattr(tokenfiles, "FILE_BYTES", 20_000)


def test_word_by_word_ids_are_those_of_the_whole_text(encode):
    ids = TokenIds(open(default_tokenizer(), encoding="utf-8").read())
    texts = ["İ ß end", "ŉ ǰ ΑΣ ΑΣ. ς ſ K", "don't 'stem (\"x\") a'b x's y'S DON'T", "é é É", "12,5 a1 1a ½ ² x² _ a_b __ a_",
             "\x1ca\x1db", "a b c", "ǅ ĳ ŀ Ǳ", "a.b. c!? d#%% e'' f'. 'tis 's 've", "日本 語 ａｂ", "ª º µ", "<|endoftext|> x", "", " \n "]
    for text in texts * 2:
        assert ids.text(text) + np.array([2], "<u4").tobytes() == encode(text)


def test_files_give_back_every_document(spark, documents, prose, scratch_dir, encode, small_files):
    more = spark.createDataFrame([(None, "no id", "", 0), (None, None, "", 0), (3, "the same id", "", 0)], documents.schema)
    rows = sorted(prose + [(None, "no id"), (None, None), (3, "the same id")], key=lambda r: (r[0] is not None, r[0] or 0))
    files = tokenfiles.write_tokens(documents.union(more), scratch_dir, default_tokenizer())
    assert files.count() > 3
    got = sorted(tokenfiles.read_tokens(files, scratch_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    assert sorted(bytes(r.ids) for r in got) == sorted(encode(t) for _, t in rows)
    assert {r.doc_id: bytes(r.ids) for r in got if r.doc_id not in (None, 3)} == {i: encode(t) for i, t in prose if i != 3}
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens

    wanted = spark.createDataFrame([(3,), (125,), (125,), (7,), (-9,), (10**9,), (None,)], "doc_id bigint")
    found = tokenfiles.fetch_tokens(wanted, files, scratch_dir).collect()
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in found) == sorted(
        (r.doc_id, r.start, bytes(r.ids)) for r in got if r.doc_id in (3, 7, 125))


def test_reads_only_the_frames_asked_for_and_checks_them(scratch_dir, small_files):
    path = os.path.join(scratch_dir, "one")
    writer = tokenfiles.TokenWriter(open(path, "wb"))
    docs = {i: np.arange(i, i + n, dtype="<u4").tobytes() for i, n in enumerate([3, 0, 499, 1, 1700, 2, 600])}
    for i, ids in docs.items():
        writer.add(i, ids)
    writer.close()

    store = fs.LocalFileSystem()
    reader = tokenfiles.TokenReader(store.open_input_file(path))
    read = []
    frame = reader.frame
    reader.frame = lambda n: read.append(n) or frame(n)
    assert reader.document(6)[3] == docs[6] and len(read) <= 2
    assert [reader.document(n)[3] for n in range(7)] == list(docs.values())

    # Any tool that knows the format reads the frames one after another and skips the table.
    whole = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(open(path, "rb").read())
    assert whole.startswith(b"".join(docs.values()))

    data = bytearray(open(path, "rb").read())
    data[int(reader.places[1]) + 12] ^= 1  # deliberately damaged for this test
    open(path, "wb").write(data)
    damaged = tokenfiles.TokenReader(store.open_input_file(path))
    assert damaged.document(0)[3] == docs[0]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.document(4)


def test_no_documents(nothing, scratch_dir):
    files = tokenfiles.write_tokens(nothing, scratch_dir, default_tokenizer())
    assert files.count() == 0 and tokenfiles.read_tokens(files, scratch_dir).count() == 0
    assert tokenfiles.fetch_tokens(nothing.select("doc_id"), files, scratch_dir).count() == 0
