"""Streaming jobs equal their batch counterparts, including after a restart
with more files landed."""

import os

from pyspark.sql import functions as F

from frames import frame_problems
from riskframe.operators import features, rfm
from riskframe.sources.transactions import RAW_SCHEMA, read_transactions
from riskframe.streaming import running


def _land(spark, src, folder, part):
    raw = spark.read.parquet(src)
    half = raw.filter(F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == part)
    half.coalesce(2).write.mode("append").parquet(folder)


def test_streaming_rfm_resumes_and_matches_batch(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "txn_raw.parquet")
    landing = f"{scratch}/landing"
    table, ckpt = f"{scratch}/rfm/table", f"{scratch}/rfm/checkpoint"
    _land(spark, src, landing, 0)
    first = running.streaming_rfm(spark, landing, table, ckpt)
    want_first = rfm.rfm(read_transactions(spark, landing), "gross")
    assert frame_problems(first.toPandas(), want_first.toPandas()) == []

    _land(spark, src, landing, 1)
    second = running.streaming_rfm(spark, landing, table, ckpt)
    want = rfm.rfm(read_transactions(spark, src), "gross")
    assert frame_problems(second.toPandas(), want.toPandas()) == []


def test_streaming_amount_stats_match_batch(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "txn_raw.parquet")
    got = running.streaming_amount_stats(spark, src, f"{scratch}/a/table", f"{scratch}/a/checkpoint")
    want = features.amount_stats(read_transactions(spark, src))
    assert frame_problems(got.select(*want.columns).toPandas(), want.toPandas()) == []


def test_small_files_share_a_batch(spark, scratch):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    rows = spark.range(60).select(F.concat(F.lit("c"), F.col("id") % 3).alias("channel_id"))
    empty.unionByName(rows, allowMissingColumns=True).repartition(6).write.parquet(f"{scratch}/landing")
    got = running.streaming_category_counts(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
    assert sorted(map(tuple, got.collect())) == [("channel_id", f"c{i}", 20) for i in range(3)]
    assert [f for f in os.listdir(f"{scratch}/table") if f.startswith(running.BATCH)] == [f"{running.BATCH}=0"]
