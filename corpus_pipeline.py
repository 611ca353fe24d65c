"""From raw documents to packed training sequences.

``STAGES`` lists the steps.  Each takes ``(spark, docs, root)``, works on all that
the step before kept, and returns a DataFrame; ``root`` holds the tables of labels
and of benchmark items.  ``run`` applies them, storing what each step returns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import contamination, packing, quality, simhash, templates
from eventide.llm.tables import read, stored, with_new_text

QUALITY_THRESHOLD = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(stored(quality.describe(docs), "statistics"), read(spark, root, "labels"))
    return quality.keep_good(docs, model, QUALITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines whose template recurs across them."""
    return _with_length(with_new_text(docs, templates.drop_boilerplate))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _with_length(contamination.remove_passages(docs, read(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack(stored(packing.tokenize(docs, packing.default_tokenizer()), "pieces"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the ``documents`` table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
