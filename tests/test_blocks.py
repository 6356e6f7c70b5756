"""Tests for stored blocks: task memory and output size do not grow with the block count."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from halfstar.models import factors
from halfstar.operators import blocks


def test_blocks_round_trip_through_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 2_000)
    df = spark.range(20_000).toDF("user_id")
    packed = blocks.pack_by_user(
        df, 20_000, lambda block: np.repeat(block["user_id"], 200)
    )
    assert packed.frame.agg(F.max(length("block"))).first()[0] <= 1_024
    total = blocks.sum_over_blocks(
        packed, 1.0, lambda ids, scale: np.array([[ids.sum() * scale]]), 1
    )
    assert total.tolist() == [[200 * sum(range(20_000))]]


def test_pass_runs_one_task_per_core_regardless_of_partition_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    with monkeypatch.context() as patch:
        patch.setattr(blocks, "task_count", lambda *_: 3 * cores)
        packed = blocks.pack_by_user(spark.range(10_000).toDF("user_id"), 10_000, len)

    def count_tasks_and_blocks(block, seen):
        seen.append(block)
        return np.array([[len(seen) == 1, 1]], float)

    assert blocks.sum_over_blocks(packed, [], count_tasks_and_blocks, 1).tolist() == [
        [cores, 3 * cores]
    ]


def test_duplicate_keys_are_aggregated_across_batches(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_DISPATCH", 1)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    columns = (
        "if(id % 2 = 0, 7, xxhash64(id % 300)) AS user_id",
        "int(id % 3) AS key",
        "id",
    )
    df = spark.range(3_000).selectExpr(*columns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        packed = blocks.pack_sums_by_user(df, ["user_id", "key"], 3_000, dict)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    unpacked = list(blocks.unpack_blocks(packed.frame.toArrow().to_batches()))
    actual = [entry for block in unpacked for entry in zip(*block.values())]
    expected = df.groupBy("user_id", "key").agg(F.sum("id"), count("*")).collect()
    assert sorted(actual) == sorted(map(tuple, expected))
    assert all(list(block["user_id"]) == sorted(block["user_id"]) for block in unpacked)
    assert sum(len(set(block["user_id"])) for block in unpacked) == 151


def test_wide_composite_keys_do_not_collide(spark):
    keys = ["user_id", *(f"key_{i}" for i in range(8))]
    key_exprs = (f"id % 256 AS {key}" for key in keys[1:])
    df = spark.range(512, numPartitions=1).selectExpr("id AS user_id", *key_exprs)
    packed = blocks.pack_sums_by_user(
        df, keys, 512, lambda block: block["user_id"].tolist()
    )
    assert list(blocks.unpack_blocks(packed.frame.toArrow().to_batches())) == [
        list(range(512))
    ]


def test_pass_peak_memory_is_bounded_regardless_of_block_count():
    ids = np.arange(200_000)
    entries = {
        "user_id": ids // 10,
        "movie_id": ids % 500,
        "n": ids * 0 + 1,
        "total": ids % 9 / 2,
    }
    chunks = blocks._serialize_block(factors._build_user_block(entries, np.arange(500)))
    movie_factors = [factors._MovieFactors(np.ones((500, 2)), 0.1)]

    def measure_peak_memory(n_blocks):
        tracemalloc.start()
        try:
            sum(
                factors._compute_movie_normal_sums(block, movie_factors)
                for block in blocks.unpack_blocks([chunks] * n_blocks)
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(20) < min(1.1 * measure_peak_memory(3), 30 * len(ids))


def test_shuffle_rows_stay_small_when_all_entries_map_to_one_block():
    entries = np.zeros(50_000, [("user_id", np.int64), ("movie_id", np.int64)])
    entries["movie_id"] = np.arange(len(entries))
    serialized = blocks._serialize_for_shuffle(entries, 7)
    chunks = serialized["parcel"].to_pylist()
    assert len(serialized["number"].unique()) == 1 and max(map(len, chunks)) <= 4_096
    assert b"".join(chunks) == entries.tobytes()


def test_packing_does_not_leak_batch_limit_to_later_jobs(spark):
    blocks.pack_sums_by_user(spark.range(10).toDF("user_id"), ["user_id"], 10, len)
    assert spark.sparkContext.getLocalProperty(blocks._BATCH_BYTES_SETTING) is None
