from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm.sharding import assign_shards
from eventide.llm.tables import stored


@pytest.mark.parametrize("hot", [0, 4000])
def test_equal_bytes_and_gapless_slots(spark, hot):
    rows = (spark.range(6000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) + 1).alias("size"),
                                     F.when(F.col("id") < hot, 17).otherwise(F.xxhash64("id")).alias("key"), F.lit(1).alias("shard")))
    got = assign_shards(stored(rows, "test-rows"), 16, "key", "size", "id").collect()
    assert sorted(r.id for r in got) == list(range(6000))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 900


def test_equal_keys_stay_together_beside_a_hot_one(spark):
    rows = spark.range(9000).select("id", F.lit(10).alias("size"), F.when(F.col("id") < 4000, F.lit(0).cast("bigint"))
                                    .when(F.col("id") < 5000, F.floor(F.col("id") / 4)).otherwise(F.xxhash64("id")).alias("key"))
    shards = defaultdict(set)
    for r in assign_shards(stored(rows, "test-rows"), 16, "key", "size", "id").collect():
        shards[r.key].add(r.shard)
    split = [s for k, s in shards.items() if k and len(s) > 1]
    assert len(shards[0]) > 5 and len(split) <= 15 and all(max(s) - min(s) == 1 for s in split)


def test_one_record_larger_than_a_shard_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 10**6, 5)] + [(i // 2, 10, i // 2) for i in range(100)], "id bigint, size bigint, key bigint")
    got = assign_shards(stored(rows, "test-rows"), 4, "key", "size", "id").collect()
    assert len(got) == 101 and len({(r.shard, r.slot) for r in got}) == 101


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], "id bigint, size bigint, key bigint"), 4, "key", "size", "id").count() == 0
