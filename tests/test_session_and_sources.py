"""Work folders and the narrow-scan guard."""

from eventide.session import fresh_dir, stable_dir, work_root
from eventide.sources.tables import spread


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/eventide/job/")
    assert stable_dir(spark, "job", "/data/x") == stable_dir(spark, "job", "/data/x/")
    assert stable_dir(spark, "job", "/data/x") != stable_dir(spark, "job", "/data/y")


def test_narrow_scans_are_spread_and_wide_ones_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(1000))


def test_utc_literals_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from eventide.functions.buckets import utc_timestamp

    def micros():
        row = spark.range(1).select(F.unix_micros(utc_timestamp("2026-03-01 12:00:00")).alias("us")).first()
        return row.us

    before = micros()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert micros() == before == 1772366400000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
