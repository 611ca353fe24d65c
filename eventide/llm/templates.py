"""Boilerplate lines, found with a tree of line templates.

Lines are parsed at a fixed depth: by their number of tokens, then by some of
their tokens.  Fields that vary become wildcards in two ways.  A token with a
digit is one at once.  In a leaf of the tree, the lines that agree with its most
common token at most positions share one template, and the other positions are
its wildcards.  Every line is in four leaves, by its leading tokens and by each
third of its tokens, so a field may vary anywhere, and templates that begin alike
meet apart in other leaves.

A template is boilerplate if a share of all different documents holds it.  The share is
larger for templates with few fixed words, which also recur by chance, and a template
found by agreement needs some fixed words in any case.  Since it is a share, prose loses no
more lines in a large corpus than in a small one.  Exact and near
copies of a document count as one, so copies alone never make a line boilerplate.
Near copies share most of their phrases.  Each document has several keys, made of
the phrases that come first in several fixed orders, and documents that share a
key are linked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import stored

LEADING = 3          # leading tokens that choose a leaf
AGREEMENT = 0.7      # share of a line's tokens that must be the leaf's common ones
SUPPORT = 0.001      # share of the different documents that hold a boilerplate template
SHORT_SUPPORT = 0.02 # the same for one with fewer than LONG fixed words
LONG = 6
DOCUMENTS = 5        # different documents that hold it in any case
SPECIFIC = 4         # fixed words that a template found by agreement has at least
PHRASES = 32         # phrases with the smallest hashes, which stand for a document's others
KEYS = 12            # keys by which near copies find each other
ORDERS = 6           # orders of phrases that make up a key
PART = 8             # tokens of a line that are counted together
SLOTS = 256          # parts of a table of boilerplate, of which a line is compared with one
HOLDERS = 2**20      # groups of texts, of which those that hold no line of a shared leaf are not parsed again


def _masked(line: Column) -> Column:
    """The line without outer white space, and with tokens that hold a digit as wildcards."""
    line = F.btrim(line, F.lit(" \t\r"))
    wild = F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<*>")
    return F.when(line.rlike("[0-9]"), wild).otherwise(line)


def _leaves(tokens: Column) -> Column:
    """The line's leaves: by its leading tokens, and by each third of its tokens."""
    n = F.size(tokens)
    third = F.ceil(n / 3).cast("int")
    parts = [(F.lit(1), F.lit(LEADING)), *[(third * i + 1, third) for i in range(3)]]
    return F.array_distinct(F.array(*[F.xxhash64(n, F.lit(i), F.slice(tokens, at, size)) for i, (at, size) in enumerate(parts)]))


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """A row for every line of every text, masked, with its tokens; blank lines too."""
    lines = docs.select(*columns, F.explode(F.split("text", "\n")).alias("line")).withColumn("line", _masked(F.col("line")))
    return lines.withColumn("tokens", F.split("line", " "))


def _parts(tokens: Column) -> Column:
    """The tokens in parts of ``PART``; the last part may be shorter."""
    starts = F.sequence(F.lit(1), F.size(tokens), F.lit(PART))
    return F.transform(starts, lambda at: F.slice(tokens, at, PART))


def _shared(tokens: Column, common: Column) -> Column:
    """The tokens that a line has in common with its leaf, each at its own position."""
    return F.array_compact(F.zip_with(tokens, common, lambda a, b: F.when(a == b, a)))


def _fixed(tokens: Column) -> Column:
    return F.size(F.array_remove(tokens, "<*>"))


def _agrees(shared: Column, size: Column) -> Column:
    return (F.size(shared) >= AGREEMENT * size) & (_fixed(shared) >= SPECIFIC)


def _table(rows: DataFrame, key: str) -> DataFrame:
    """One row with an array of ``SLOTS`` arrays, which hold the ``rows`` by their ``key``.

    For boilerplate only: a share of all documents holds each of its templates, so there are few in any corpus.
    """
    slots = rows.groupBy(F.pmod(key, F.lit(SLOTS)).alias("id")).agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))
    every = rows.sparkSession.range(SLOTS).join(slots, "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "rows")))["rows"].alias(f"__{key}"))


def _found(key: Column, table: str, accept: Callable[[Column], Column]) -> Column:
    """Whether the table has a row with this key that is accepted."""
    column = f"__{table}"
    rows = F.get(column, F.pmod(key, F.lit(SLOTS)).cast("int"))
    return F.coalesce(F.exists(rows, lambda row: (row[table] == key) & accept(row)), F.lit(False))


def _originals(sketches: DataFrame) -> DataFrame:
    """(node, root): the ``copy`` that stands for each one with near copies, given their ``phrases``."""
    order = lambda n: F.lit((n * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63)
    first = lambda n: F.array_min(F.transform("phrases", lambda x: x.bitwiseXOR(order(n))))
    keys = F.array(*[F.xxhash64(*[first(k * ORDERS + n + 1) for n in range(ORDERS)]) for k in range(KEYS)])
    keyed = stored(sketches.select("copy", F.posexplode(keys).alias("k", "key")), "copy-keys")
    shared = keyed.groupBy("k", "key").agg(F.min("copy").alias("a"), F.max("copy").alias("b")).where("a < b").drop("b")
    return connected_components(keyed.join(shared, ["k", "key"]).where("a < copy").select("a", "copy"))


def _needed(fixed: Column, documents: int, support: float, short_support: float) -> Column:
    """How many of so many different documents must hold a template with ``fixed`` words."""
    return F.greatest(F.lit(DOCUMENTS), documents * F.when(fixed < LONG, short_support).otherwise(support))


def drop_boilerplate(docs: DataFrame, support: float = SUPPORT, short_support: float = SHORT_SUPPORT) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``.

    A line goes if at least the share ``support`` of all different documents holds its
    template, and ``DOCUMENTS`` of them.  ``short_support`` takes its place for templates of fewer
    than ``LONG`` fixed words.

    Adds ``n_lines`` and ``n_dropped`` (replacing columns of those names).  Null
    texts stay null with no lines.  Blank lines are never boilerplate.  A document
    that is all boilerplate keeps an empty text.  Rows without a ``doc_id`` count
    towards the templates but keep their text.
    """
    docs = docs.drop("n_lines", "n_dropped")
    texts = docs.where("text is not null").withColumn("copy", F.xxhash64("text"))
    phrases = F.transform(F.array_remove(F.split("text", r"[\n.,;:!?]"), ""), lambda x: F.xxhash64(x))
    phrases = F.slice(F.sort_array(F.array_distinct(phrases)), 1, PHRASES)
    originals = _originals(texts.select("copy", phrases.alias("phrases")))
    parsed = _lines(texts, "copy").select(
        "copy", F.when(F.col("line") != "", F.xxhash64("line")).alias("template"), _fixed(F.col("tokens")).alias("fixed"),
        _leaves(F.col("tokens")).alias("leaves"))
    parsed = parsed.join(originals, F.col("copy") == F.col("node"), "left").select(
        "copy", F.coalesce("root", "copy").alias("original"), "template", "fixed", "leaves")
    parsed = stored(parsed, "line-templates")
    documents = parsed.select("original").distinct().count()
    parsed = parsed.where("template is not null")
    needed = lambda words: _needed(words, documents, support, short_support)
    least = max(DOCUMENTS, documents * min(support, short_support))
    exact = (parsed.select("template", "fixed", "original").distinct().groupBy("template").agg(
             F.count("*").alias("n"), F.first("fixed").alias("fixed")).where(F.col("n") >= needed(F.col("fixed"))).select("template"))
    exact = stored(exact, "boilerplate-templates")

    # Leaves that enough documents share, with wildcards that are not digits: their common token at each position.
    # The first count takes copies for documents, so that only its few leaves need the second one.
    rare = (parsed.join(F.broadcast(exact), "template", "left_anti")
            .select("copy", "original", "template", F.explode("leaves").alias("leaf")))
    large = stored(rare.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("leaf"), "large-leaves")
    rare = stored(rare.join(large, "leaf").groupBy("leaf", "original", "template").agg(F.min("copy").alias("copy")), "line-leaves")
    leaves = (rare.groupBy("leaf", "original").agg(F.min("template").alias("a"), F.max("template").alias("b"))
              .groupBy("leaf").agg(F.count("*").alias("n"), F.min("a").alias("a"), F.max("b").alias("b"))
              .where((F.col("n") >= least) & F.expr("a < b")).select("leaf"))
    leaves = stored(leaves, "shared-leaves")
    rare = rare.join(F.broadcast(leaves), "leaf")
    group = lambda copy: F.pmod(copy, F.lit(HOLDERS))
    holders = stored(rare.groupBy("template").agg(F.min("copy").alias("copy")).select(group("copy").alias("group")).distinct(), "line-holders")
    members = (_lines(texts.join(F.broadcast(holders), group(F.col("copy")) == F.col("group"), "left_semi")).where("line != ''")
               .select("line", F.explode(_leaves(F.col("tokens"))).alias("leaf"))
               .join(F.broadcast(leaves), "leaf").distinct().withColumn("template", F.xxhash64("line"))
               .join(F.broadcast(exact), "template", "left_anti"))
    members = stored(members, "leaf-members")
    # Lines of a leaf have most of their parts in common, so equal parts are counted before their tokens.
    parts = members.select("leaf", F.posexplode(_parts(F.split("line", " "))).alias("part", "tokens")).groupBy("leaf", "part", "tokens").count()
    parts = stored(parts, "leaf-parts")
    tokens = parts.select("leaf", "part", "count", F.posexplode("tokens")).withColumn("pos", F.col("part") * PART + F.col("pos"))
    votes = (tokens.groupBy("leaf", "pos", "col").agg(F.sum("count").alias("count"))
             .groupBy("leaf", "pos").agg(F.max_by("col", F.struct("count", "col")).alias("col")))
    common = votes.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("pos", "col")))["col"].alias("common"))
    common = stored(common, "leaf-tokens")
    shared = members.join(F.broadcast(common), "leaf").select(
        "leaf", "template", F.size(F.split("line", " ")).alias("size"), _shared(F.split("line", " "), F.col("common")).alias("shared"))
    joined = shared.where(_agrees(F.col("shared"), F.col("size"))).select("leaf", "template", _fixed(F.col("shared")).alias("fixed"))
    general = (rare.join(joined, ["template", "leaf"]).groupBy("leaf", "original").agg(F.min("fixed").alias("fixed")).groupBy("leaf")
               .agg(F.count("*").alias("n"), F.min("fixed").alias("fixed")).where(F.col("n") >= needed(F.col("fixed"))).select("leaf"))
    general = stored(common.join(general, "leaf").withColumn("size", F.size("common")), "boilerplate-leaves")

    # Each text is compared with all boilerplate where it lies, so no text is shuffled.
    sizes = general.agg(F.collect_set("size").alias("__sizes"))
    rules = _table(exact, "template").crossJoin(_table(general.select("leaf", "common"), "leaf")).crossJoin(sizes)
    found = docs.crossJoin(F.broadcast(rules))
    varied = lambda tokens: F.exists(_leaves(tokens), lambda leaf: _found(
        leaf, "leaf", lambda row: _agrees(_shared(tokens, row["common"]), F.size(tokens))))
    boilerplate = lambda line: (line != "") & (_found(F.xxhash64(line), "template", lambda row: F.lit(True)) | (
        (F.size("__sizes") > 0) & F.exists(F.array(F.split(line, " ")), lambda tokens: F.array_contains("__sizes", F.size(tokens)) & varied(tokens))))
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("line"), _masked(x).alias("masked")))
    keep = F.filter(lines, lambda x: F.col("doc_id").isNull() | ~boilerplate(x["masked"]))["line"]
    found = found.withColumn("__kept", keep)
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    n_kept = F.when(F.col("text").isNull(), 0).otherwise(F.size("__kept"))
    return found.select(*[F.array_join("__kept", "\n").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                        n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))
