import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up documents: nulls, empty and long texts, copies, near copies, shared passages, repeated words."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgö", k=rng.randint(1, 9))) for _ in range(3000)]

    def text(n):
        words = rng.choices(vocabulary, k=n)
        return " ".join(w + rng.choice(["", "", "", ".", ",", "\n"]) for w in words)

    docs = [text(rng.choice([1, 3, 20, 34, 35, 36, 90, 300])) for _ in range(120)]
    passage = text(40)
    docs += [f"{text(30)} {passage}\t{text(25)}" for _ in range(4)]
    docs += [docs[7]] * 3 + [docs[100]] * 5
    long = text(6000)
    docs += [long, long.replace("a", "b", 1), f"{text(50)} {docs[60]} {text(50)}", "x " * 400, "one two " * 30]
    docs += [None, None, "", " \n ", "İ ß   end", "Mixed CASE Words 12 34"]
    return list(enumerate(docs))


@pytest.fixture(scope="session")
def documents(spark, prose):
    return spark.createDataFrame([(i, t, "made up", i) for i, t in prose],
                                 "doc_id bigint, text string, shard string, length bigint").repartition(5)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
