import datetime as dt
import uuid

from pyspark.sql import functions as F

from eventide.functions.stamp import GREGORIAN_OFFSET_100NS, time_uuid, uuid_time_micros


def test_layout_matches_rfc4122_version1(spark):
    ts = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    seqs = [0, 1, 2**40 + 7, 2**61 + 12345]
    df = spark.createDataFrame([(s, ts) for s in seqs], "seq long, ts timestamp")
    out = df.select("seq", time_uuid("ts", "seq").alias("u"), uuid_time_micros(time_uuid("ts", "seq")).alias("us"))
    epoch = dt.datetime(1970, 1, 1)
    want_us = (ts - epoch) // dt.timedelta(microseconds=1)
    seen = set()
    for r in out.collect():
        u = uuid.UUID(r.u)
        assert r.u == str(u) and r.u == r.u.lower() and len(r.u) == 36
        assert u.version == 1 and u.variant == uuid.RFC_4122
        assert u.time == want_us * 10 + GREGORIAN_OFFSET_100NS
        assert r.us == want_us
        assert (u.clock_seq << 48 | u.node) == r.seq
        seen.add(r.u)
    assert len(seen) == len(seqs)


def test_same_input_same_stamp(spark):
    df = spark.range(1000).select(F.col("id").alias("seq"), F.lit(dt.datetime(2026, 3, 1)).alias("ts"))
    a = {r.seq: r.u for r in df.select("seq", time_uuid("ts", "seq").alias("u")).collect()}
    b = {r.seq: r.u for r in df.repartition(7).select("seq", time_uuid("ts", "seq").alias("u")).collect()}
    assert a == b and len(set(a.values())) == 1000
