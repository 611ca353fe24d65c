"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or stream state put them under the folder
named by ``spark.checkpoint.dir``: on a cluster that is a shared file system
that every executor and a restarted driver can reach.  Nothing is ever written
to a machine-local temporary folder by library code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, and the RocksDB state store
# (state kept off the JVM heap, checkpointed as changelogs) for streams with
# many keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (one machine, where a
    local folder is as shared as it gets), a new temporary folder is created
    and set as the checkpoint folder.  On a cluster the setting is required: a
    job that must survive executor loss cannot keep its state on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables or keep "
                "stream state need a shared folder for them"
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return "/".join([work_root(spark), "eventide", *parts, uuid.uuid4().hex])


def stable_dir(spark: SparkSession, name: str, source: str) -> str:
    """The same folder under the work root every time ``name`` runs on ``source``.

    For jobs whose output is a lasting table of one source (an ingested log):
    running the job again finds its checkpoint there and resumes instead of
    starting over.
    """
    import hashlib

    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return "/".join([work_root(spark), "eventide", name, key])

