import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm.infill import BLOCK, LineTree, fill_in_middle, restored


def expected(doc_id, text):
    """The same with plain string functions."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text:
        return doc_id, text, "plain", len(lines), None, None, text
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form, out = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    if draws[3] % 100 < 50:
        form, out = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, out, form, len(lines), len(prefix), len(middle), text


def test_moves_the_middle_and_restores_it(spark, prose):
    long = "\n".join("é" * (i % 300) for i in range(400))
    rows = prose + [(1000 + i, t) for i, t in enumerate([long, long + "\n", "\n" * 9000, "one <S> two\nthree", "<\n<S\nP>\n", "x" * 9000, "\n", "𝒳\n𝒴"] * 4)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, form string").repartition(4)
    got = fill_in_middle(docs).withColumn("again", restored(F.col("text"), F.col("form")))
    got = got.select("doc_id", "text", "form", "n_lines", "prefix_chars", "middle_chars", "again").collect()
    assert Counter(map(tuple, got)) == Counter(expected(i, t) for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rates(spark, documents, nothing):
    assert {r.form for r in fill_in_middle(documents, rate=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(documents, suffix_first=100).collect()} == {"plain", "spm"}
    assert fill_in_middle(nothing).count() == 0
    without = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n")], "doc_id bigint, text string")
    assert len({r.text for r in fill_in_middle(without).collect()}) == 1


def test_every_line_end_of_a_text_over_many_blocks():
    data = b"".join(b"\xc3\xa9" * (i * 37 % 900) + b"\n" for i in range(120)) + b"end"
    tree, at = LineTree(data), 0
    assert len(data) > 9 * BLOCK and tree.n_lines == 121
    for line, part in enumerate(data.splitlines(keepends=True), 1):
        at += len(part)
        assert tree.end_of(line) == at and tree.chars_before(at) == len(data[:at].decode())
