"""Streaming readers.

A table folder is read as a file stream: new files dropped into it become new
micro-batches, and the source's offsets are saved in the query checkpoint, so
a restarted query resumes exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide import schemas
from eventide.sources.files import is_directory

# Files are taken however long before the newest one they were last changed:
# copies and backfills keep their old times.
EVERY_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of files as a stream with a declared schema.

    ``file_glob`` restricts the stream to matching file names, which lets one
    table be streamed out of a folder that holds several.  Micro-batches can be
    bounded by files or by bytes, not by both.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", EVERY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(path)


def read_feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw feed stored as ``<root>/event_feed.parquet``.

    Works both when that name is a folder that producers keep adding files to
    and when it is a single file beside other tables.  A single file is read
    as one split (Parquet splits only at row groups), so its stream is spread
    round-robin over the cluster's cores before the JSON parsing; a folder of
    files is already read in parallel and is left as it is.
    """
    path = f"{root.rstrip('/')}/event_feed.parquet"
    if is_directory(spark, path):
        return read_table_stream(spark, path, schemas.FEED, None, max_files_per_trigger,
                                 max_bytes_per_trigger=max_bytes_per_trigger)
    stream = read_table_stream(spark, root, schemas.FEED, "event_feed.parquet", max_files_per_trigger,
                               max_bytes_per_trigger=max_bytes_per_trigger)
    return stream.repartition(spark.sparkContext.defaultParallelism)


def feed_identity(spark: SparkSession, root: str) -> str:
    """What a lasting ingest of the feed belongs to.

    A folder keeps its identity as files are added.  A single file that is
    written anew is another feed, so its size and time count too.
    """
    path = f"{root.rstrip('/')}/event_feed.parquet"
    if is_directory(spark, path):
        return path
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return f"{path}:{status.getLen()}:{status.getModificationTime()}"
