"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import fresh_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work root, and read back.

    Cuts the lineage: whatever reads the result never recomputes ``df``, also
    after executors are lost.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with further columns."""
    return StructType(df.schema.fields + StructType.fromDDL(ddl).fields)


def with_new_text(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the ``text`` that ``change`` gives them.

    Its other columns stay as they are, also those named like results of ``change``.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("__others")
    changed = change(docs.select("doc_id", "text", others))
    return changed.select(*[F.col("text") if c == "text" else F.col(f"__others.`{c}`") for c in docs.columns])


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``: a two-level lookup."""
    if not splitters:
        return F.lit(0)
    step = max(1, round(len(splitters) ** 0.5))
    blocks = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    firsts = F.array(*[F.lit(b[0]) for b in blocks])
    table = F.array(*[F.array(*[F.lit(x) for x in b]) for b in blocks])
    below = lambda xs: F.size(F.filter(xs, lambda x: x <= key))
    block = below(firsts)
    return F.when(block == 0, 0).otherwise((block - 1) * step + below(F.get(table, block - 1)))


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and its path there, for tasks that write or read files themselves."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
