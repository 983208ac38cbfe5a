"""Running aggregates over the transaction table read as a stream.

Each job is a stateful streaming ``groupBy`` (Spark keeps the per-key state
in its checkpointed state store) written in *update* mode: every micro-batch
carries only the keys whose aggregate changed, with their full current
value. ``foreachBatch`` writes those rows to ``<table>/batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own earlier
output and nothing is counted twice. The current table is the row of the
highest batch for each key: one shuffle by key when read.

A micro-batch has fixed costs (a commit of every state partition, a folder of
changes), so its size goes by bytes: a backlog of many small files takes few
batches, one of large files stays bounded.

Late rows need no watermark here: the aggregates are over all time, not
over event-time windows, so an old ``TransactionStartTime`` is folded in
like any other row and no state is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import elapsed_days
from ..operators.rfm import gross_monetary, with_snapshot
from ..sources.transactions import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, RAW_SCHEMA, TIME, TXN_ID, to_export_names

BATCH = "batch_id"
#: Bytes of new files that one micro-batch takes; it always takes one file.
BATCH_BYTES = 1 << 30


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def transaction_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed transaction table as a stream of files in arrival order, under export names.

    ``path`` is the table's folder, where new files land; a table stored as a
    single file is streamed by watching its folder for that file name only. A
    micro-batch takes ``files_per_trigger`` files, or about ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(RAW_SCHEMA).option(*limit)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return to_export_names(reader.parquet(path))


def run_update_stream(aggregated: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Run ``aggregated`` over every input available now, keeping its changes in ``table_dir``.

    Restarting with the same ``checkpoint_dir`` resumes after the last
    committed micro-batch.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{BATCH}={batch_id}")

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def current_rows(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest row per key across the change batches written by ``run_update_stream``."""
    changes = spark.read.parquet(table_dir)
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def category_count_stream(txn: DataFrame) -> DataFrame:
    """Streaming counts per (column, value) of ProductCategory and ChannelId, non-null values."""
    pairs = F.explode(F.array(
        F.struct(F.lit("product_category").alias("column"), F.col(CATEGORY).alias("value")),
        F.struct(F.lit("channel_id").alias("column"), F.col(CHANNEL).alias("value")),
    )).alias("p")
    return (
        txn.select(pairs).select("p.column", "p.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    )


def amount_stats_measures() -> dict[str, Column]:
    a = F.col(AMOUNT)
    return {
        "TotalAmount": F.coalesce(F.sum(a), F.lit(0.0)),
        "AvgAmount": F.avg(a),
        "StdAmount": F.stddev_samp(a),
        "TransactionCount": F.count(a),
    }


def amount_stats_stream(txn: DataFrame) -> DataFrame:
    """Streaming per-customer amount totals, means, sample deviations and counts."""
    m = amount_stats_measures()
    return (
        txn.filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER).agg(*[e.alias(n) for n, e in m.items()])
    )


def rfm_state_stream(txn: DataFrame) -> DataFrame:
    """Streaming per-customer last time, Frequency and gross Monetary.

    The null customer is kept as a group of its own: its latest time still
    moves the table-wide snapshot that Recency is measured against.
    """
    return txn.groupBy(CUSTOMER).agg(
        F.max(TIME).alias("last_time"),
        F.count(TXN_ID).alias("Frequency"),
        gross_monetary(F.col(AMOUNT)).alias("Monetary"),
    )


def rfm_from_state(state: DataFrame) -> DataFrame:
    """Gross RFM from the current per-customer state; snapshot = latest time of any row."""
    snap = state.agg(F.max("last_time").alias("snapshot"))
    return (
        with_snapshot(state.filter(F.col(CUSTOMER).isNotNull()), snap)
        .select(
            CUSTOMER,
            elapsed_days(F.col("last_time"), F.col("snapshot")).alias("Recency"),
            "Frequency",
            "Monetary",
        )
    )


def streaming_category_counts(spark: SparkSession, txn_path: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Bring the category/channel counts up to date with every file in ``txn_path``."""
    run_update_stream(category_count_stream(transaction_stream(spark, txn_path)), table_dir, checkpoint_dir)
    return current_rows(spark, table_dir, ["column", "value"], ["count"])


def streaming_amount_stats(spark: SparkSession, txn_path: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Bring the per-customer amount statistics up to date with every file in ``txn_path``."""
    run_update_stream(amount_stats_stream(transaction_stream(spark, txn_path)), table_dir, checkpoint_dir)
    return current_rows(spark, table_dir, [CUSTOMER], list(amount_stats_measures()))


def streaming_rfm(spark: SparkSession, txn_path: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Bring the per-customer gross RFM up to date with every file in ``txn_path``."""
    run_update_stream(rfm_state_stream(transaction_stream(spark, txn_path)), table_dir, checkpoint_dir)
    state = current_rows(spark, table_dir, [CUSTOMER], ["last_time", "Frequency", "Monetary"])
    return rfm_from_state(state)
