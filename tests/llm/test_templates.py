import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.templates import drop_boilerplate


def made_up():
    """Articles with a licence line, page numbers, and an author line whose name varies."""
    rng = random.Random(4)
    line = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    docs = []
    for i in range(30):
        body = [line(rng.randint(4, 12)) for _ in range(3)]
        docs.append((i, [body[0], f"Page {i} of  {i * 7}", body[1], "All rights are kept.", body[2],
                         f"This page was written by the author {line(1)} for you"], body))
    copied = [line(8) for _ in range(4)]
    return docs + [(100 + i, copied, copied) for i in range(40)]


def test_drops_templates_and_keeps_copies(spark):
    docs = made_up()
    rows = [(i, "\n".join(lines), 5) for i, lines, _ in docs] + [(200, None, 1), (201, "", 1), (202, "\n\n", 1)]
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, n_lines int")).collect()}
    assert {i: got[i].text for i, _, _ in docs} == {i: "\n".join(kept) for i, _, kept in docs}
    assert all(got[i].n_lines == len(lines) and got[i].n_dropped == len(lines) - len(kept) for i, lines, kept in docs)
    assert (got[200].text, got[200].n_lines, got[201].text, got[202].text) == (None, 0, "", "\n\n")


def made_up_line(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def texts_after(spark, rows):
    return {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}


def test_whole_blocks_go(spark):
    rng = random.Random(8)
    block = [made_up_line(rng, 3) for _ in range(5)]
    bodies = {i: [made_up_line(rng, 9) for _ in range(8)] for i in range(20)}
    got = texts_after(spark, [(i, "\n".join(body + block)) for i, body in bodies.items()])
    assert got == {i: "\n".join(body) for i, body in bodies.items()}


def test_copies_neither_add_nor_take_support(spark):
    rng = random.Random(9)
    bodies = [[made_up_line(rng, 9) for _ in range(12)] for _ in range(10)]
    copied, near = ([made_up_line(rng, 9) for _ in range(12)] for _ in range(2))
    bodies += [copied] * 200
    for i in range(60):
        bodies.append(near[:i % 12] + [f"{near[i % 12]} {made_up_line(rng, 1)}"] + near[i % 12 + 1:])
    got = texts_after(spark, [(i, "\n".join([*body, "All rights are kept."])) for i, body in enumerate(bodies)])
    assert got == {i: "\n".join(body) for i, body in enumerate(bodies)}


def test_a_refrain_in_one_document_stays(spark):
    rng = random.Random(10)
    song = "\n".join(f"{made_up_line(rng, 7)}\nSing it again.\n* * *" for _ in range(12))
    others = [(i, made_up_line(rng, 20)) for i in range(1, 9)]
    assert texts_after(spark, [(0, song), *others]) == dict([(0, song), *others])


def test_fields_vary_anywhere(spark):
    rng = random.Random(11)
    forms = ["Posted by {} on Monday", "{} wrote this page for us", "Read more about {} in our archive",
             "Read more about {} from other readers", "Read more about {} from other readers"]
    bodies = {i: made_up_line(rng, 12) for i in range(60)}
    got = texts_after(spark, [(i, "\n".join([body, forms[i % 5].format(made_up_line(rng, 1))])) for i, body in bodies.items()])
    assert got == bodies


def test_only_very_short_lines_recur_in_prose(documents, prose):
    got = {r.doc_id: r.text for r in drop_boilerplate(documents).collect()}
    for i, text in prose:
        lines = lambda t: [x for x in (t or "").split("\n") if len(x.split()) > 2]
        assert lines(got[i]) == lines(text)


def test_no_rows(nothing):
    assert drop_boilerplate(nothing).count() == 0


def test_questions_that_begin_alike_stay(spark):
    rng = random.Random(12)
    ends = ["want", "think", "mean", "see", "need"]
    rows = [(i, f"{made_up_line(rng, 12)}\nWhat do you {end}?") for i, end in enumerate(ends)]
    assert texts_after(spark, rows) == dict(rows)


def test_prose_loses_no_more_lines_in_a_larger_corpus(spark):
    """Short lines recur by chance, and more of them the more documents there are."""
    rng = random.Random(13)
    said = [f"{made_up_line(rng, 1)} {made_up_line(rng, 1)}." for _ in range(400)]
    for n in (200, 1000, 4000):
        rows = [(i, "\n".join([made_up_line(rng, 9), rng.choice(said), made_up_line(rng, 9)])) for i in range(n)]
        docs = spark.createDataFrame([(i, f"{text}\nAll rights are kept by us.") for i, text in rows], "doc_id bigint, text string")
        assert {r.doc_id: r.text for r in drop_boilerplate(docs).collect()} == dict(rows)


def test_exact_templates_by_counting_documents(spark):
    """Lines of made-up words, some with a number that varies, in different shares of the documents."""
    rng = random.Random(14)
    forms = [made_up_line(rng, 1 + i % 9) + (" no. {} b" if i % 3 == 0 else "") for i in range(45)]
    docs = {}
    for i in range(300):
        lines = [made_up_line(rng, 8) for _ in range(12)] + [f.format(rng.randrange(10**6)) for k, f in enumerate(forms) if rng.random() < k / 300]
        rng.shuffle(lines)
        docs[i] = lines
    template = lambda line: tuple("*" if re.search("[0-9]", word) else word for word in line.split())
    holders = defaultdict(set)
    for i, lines in docs.items():
        for line in lines:
            holders[template(line)].add(i)
    gone = {t for t, ids in holders.items() if len(ids) >= 300 * (0.1 if sum(w != "*" for w in t) < 6 else 0.03)}
    assert 10 < len(gone) < 40
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs.items()], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate(rows, 0.03, 0.1).collect()}
    assert got == {i: "\n".join(line for line in lines if template(line) not in gone) for i, lines in docs.items()}


def test_texts_stay_where_they_are(spark):
    """Boilerplate goes to the texts, not texts to the boilerplate, also where Spark broadcasts no table by itself."""
    rng = random.Random(15)
    forms = ["All rights are kept.", "This page was written by the author {} for you"]
    bodies = {i: made_up_line(rng, 12) for i in range(80)}
    rows = [(i, "\n".join([body, *[f.format(made_up_line(rng, 1)) for f in forms]])) for i, body in bodies.items()]
    docs = stored(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8), "test-rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = drop_boilerplate(docs.withColumn("part", F.spark_partition_id())).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.text for r in got} == bodies
    assert len({r.part for r in got}) > 1 and all(r.part == r.now for r in got)
