"""The operators applied to stored tables: each job takes ``(spark, root)``.

``root`` holds ``documents`` (``doc_id``, ``text``, ...), ``pages`` (``page_id``,
``url``, ``html``), ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``,
``quality``) as Parquet tables.  The jobs report what the operators did, with
digests in place of long contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (bucketdigest, contamination, infill, packing, passages, pii, quality, sharding, simhash,
                          templates, tokenfiles, warc)
from eventide.llm.tables import read, stored
from eventide.llm.tokens import default_tokenizer
from eventide.session import fresh_dir

QUALITY_THRESHOLD = 0.3
SHARDS = 16


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    pieces = packing.tokenize(read(spark, root, "documents"), default_tokenizer())
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plain spans, and all spans."""
    found = pii.find_personal_data(read(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("plain", 256).alias("base_sha256"),
                        "spans", "n_disguised")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes; equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "document-sizes")
    placed = sharding.assign_shards(rows, SHARDS, key="text_hash", size="size", tie="doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives, and what reading them back through the index gives."""
    folder = fresh_dir(spark, "llm", "warc")
    pages = read(spark, root, "pages").select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"))
    places = warc.write_archives(pages, folder)
    directory = warc.write_index(places, folder)
    keys = pages.select(warc.url_key(F.col("url")).alias("url_key")).distinct()
    records = warc.fetch(warc.locate(keys, folder, directory), folder)
    return records.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark phrases, and of which items."""
    found = contamination.find_passages(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Quartile digests of every document and of an edited copy, and how alike they are."""
    return bucketdigest.compare_with_next(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out for testing."""
    described = stored(quality.describe(read(spark, root, "documents")), "statistics")
    model = quality.fit(described, read(spark, root, "labels").where(~_held_out()))
    return quality.score(described, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages that recur, and a digest of the others."""
    return passages.repeated_passages(read(spark, root, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.drop_boilerplate(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", "text")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of it and of the text rebuilt from it."""
    found = infill.fill_in_middle(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens as read back from the binary files they were written to."""
    folder = fresh_dir(spark, "llm", "tokens")
    files = tokenfiles.write_tokens(read(spark, root, "documents"), folder, default_tokenizer())
    return tokenfiles.read_tokens(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
