"""Incremental feature job: merge arriving transaction batches into stored customer state.

State lives under ``state_dir`` and is only ever added to:

- ``versions/<seq>-<id>/customers``: one row per customer (the row with a
  null CustomerId keeps the latest time of customer-less rows, which the
  snapshot needs) holding mergeable partial aggregates: first and last time,
  transaction count, positive and negative spend, and amount count, sum,
  mean and sum of squared deviations (merged with the parallel-variance
  formula, so no precision is lost to cancellation).
- ``versions/<seq>-<id>/categories``: (customer, column, value, count) for
  ProductCategory and ChannelId, merged by adding counts.
- ``versions/<seq>-<id>/batches``: the batch ids that the merge applied.
- ``log/merge-<seq>-<id>``: the commit record of one merge, a single row naming
  its version folder. A version without a log entry (a run that stopped
  mid-write) is never read, so a restart resumes from the last committed merge
  and re-applies nothing.

Batches are applied in manifest ``received_at`` order; batches missing from
the manifest or without a time come last. Batch ids stay in tables: pending ones
are found by an anti-join and picked by a semi-join. Each merge joins the
per-customer state with the pre-aggregated batch (one row per customer per
side), so the shuffle is customer-sized whatever the batch holds. After each
merge the table-wide parts (snapshot, fences, quantile label) are recomputed
over the whole state and the feature table is written as a new version.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordered import running_totals
from ..functions.quantiles import exact_quantiles, iqr_fences
from ..functions.timeutil import elapsed_days
from ..operators.features import AMOUNT_MEASURES, clip
from ..session import materialize
from ..sources.feature_store import read_features, write_features
from ..sources.transactions import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, TIME, TXN_ID

log = logging.getLogger(__name__)

BATCH = "BatchId"
CATEGORY_COLUMNS = [CATEGORY, CHANNEL]
LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)


def pending_batches(txn: DataFrame, manifest: DataFrame, applied: DataFrame | None, merges: int) -> tuple[DataFrame, int]:
    """(batch_id, merge) of the batches in ``txn`` that are not in ``applied``, and the number of merges.

    Merges count from 0, hold equally many batches and follow the order of arrival.
    """
    received = manifest.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    landed = txn.select(F.col(BATCH).alias("batch_id")).distinct()
    if applied is not None:
        landed = landed.join(applied, landed["batch_id"].eqNullSafe(applied["batch_id"]), "left_anti")
    arrival = F.coalesce(F.unix_micros("received_at"), F.lit(2**63 - 1)).alias("arrival")
    pending = materialize(landed.join(received, "batch_id", "left").select("batch_id", arrival))
    n = pending.count()
    merges = min(max(1, merges), n)
    if merges < 2:
        return pending.select("batch_id", F.lit(0).alias("merge")), merges
    merge = F.floor((F.col("seq") - 1) * merges / n).alias("merge")
    return materialize(running_totals(pending, "arrival", []).select("batch_id", merge)), merges


def batch_partials(txn: DataFrame) -> DataFrame:
    """Per-customer partial aggregates of a set of transactions (null customer kept)."""
    a = F.col(AMOUNT)
    return txn.groupBy(CUSTOMER).agg(
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.count(TXN_ID).alias("Frequency"),
        F.sum(F.when(a > 0, a)).alias("pos_sum"),
        F.sum(F.when(a < 0, -a)).alias("neg_sum"),
        F.count(a).alias("n"),
        F.sum(a).alias("total"),
        F.avg(a).alias("mean"),
        (F.var_pop(a) * F.count(a)).alias("m2"),
    )


def category_partials(txn: DataFrame) -> DataFrame:
    parts = [
        txn.filter(F.col(CUSTOMER).isNotNull() & F.col(c).isNotNull())
        .groupBy(CUSTOMER, F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(CUSTOMER, F.lit(c).alias("column"), "value", "count")
        for c in CATEGORY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def _add(x: Column, y: Column) -> Column:
    """Sum of two nullable partial sums: null only when both are null."""
    return F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def merge_partials(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two per-customer partial tables (each one row per customer)."""
    s, b = state.alias("s"), batch.alias("b")
    joined = s.join(b, F.col(f"s.{CUSTOMER}").eqNullSafe(F.col(f"b.{CUSTOMER}")), "full")

    def side(name: str, which: str) -> Column:
        return F.col(f"{which}.{name}")

    ns, nb = F.coalesce(side("n", "s"), F.lit(0)), F.coalesce(side("n", "b"), F.lit(0))
    n = ns + nb
    delta = side("mean", "b") - side("mean", "s")
    mean = (
        F.when(ns == 0, side("mean", "b"))
        .when(nb == 0, side("mean", "s"))
        .otherwise(side("mean", "s") + delta * nb / n)
    )
    m2 = (
        F.when(ns == 0, side("m2", "b"))
        .when(nb == 0, side("m2", "s"))
        .otherwise(side("m2", "s") + side("m2", "b") + delta * delta * ns * nb / n)
    )
    return joined.select(
        F.coalesce(side(CUSTOMER, "s"), side(CUSTOMER, "b")).alias(CUSTOMER),
        F.least(side("first_time", "s"), side("first_time", "b")).alias("first_time"),
        F.greatest(side("last_time", "s"), side("last_time", "b")).alias("last_time"),
        (F.coalesce(side("Frequency", "s"), F.lit(0)) + F.coalesce(side("Frequency", "b"), F.lit(0))).alias("Frequency"),
        _add(side("pos_sum", "s"), side("pos_sum", "b")).alias("pos_sum"),
        _add(side("neg_sum", "s"), side("neg_sum", "b")).alias("neg_sum"),
        n.alias("n"),
        _add(side("total", "s"), side("total", "b")).alias("total"),
        mean.alias("mean"),
        m2.alias("m2"),
    )


def merge_categories(state: DataFrame, batch: DataFrame) -> DataFrame:
    return state.unionByName(batch).groupBy(CUSTOMER, "column", "value").agg(F.sum("count").alias("count"))


def dominant_values(categories: DataFrame) -> DataFrame:
    """CustomerId, ProductCategory, ChannelId: commonest value, smallest on a tie."""
    best = categories.groupBy(CUSTOMER, "column").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("best")
    )
    return best.groupBy(CUSTOMER).pivot("column", CATEGORY_COLUMNS).agg(F.first(F.col("best.value")))


def features_from_state(customers: DataFrame, categories: DataFrame, risk_percentile: float = 0.25) -> DataFrame:
    """The 12-column feature table from merged state, with table-wide parts recomputed."""
    snap = customers.agg(F.unix_micros(F.max("last_time")).alias("us")).collect()[0]["us"]
    snap_lit = F.timestamp_micros(F.lit(snap)) if snap is not None else F.lit(None).cast("timestamp")
    rollup = materialize(
        customers.filter(F.col(CUSTOMER).isNotNull())
        .join(dominant_values(categories), CUSTOMER, "left")
        .select(
            CUSTOMER,
            "first_time",
            "last_time",
            "Frequency",
            F.coalesce(F.col("pos_sum"), F.col("neg_sum"), F.lit(0.0)).alias("MonetaryGross"),
            F.coalesce(F.col("total"), F.lit(0.0)).alias("TotalAmount"),
            F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("AvgAmount"),
            F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1))).alias("StdAmount"),
            F.col("n").alias("TransactionCount"),
            F.coalesce(F.col(CATEGORY), F.lit("unknown")).alias(CATEGORY),
            F.coalesce(F.col(CHANNEL), F.lit("unknown")).alias(CHANNEL),
        )
    )
    q = exact_quantiles(rollup, ["TotalAmount", "AvgAmount", "MonetaryGross"], [0.25, 0.75, risk_percentile])
    fences = {m: iqr_fences(q[m]) for m in AMOUNT_MEASURES}
    threshold = q["MonetaryGross"][risk_percentile]
    money = F.col("MonetaryGross")
    label = F.lit(0) if threshold is None else (money <= F.lit(threshold)).cast("int")
    return rollup.select(
        CUSTOMER,
        *[clip(F.col(m), fences[m]["lower"], fences[m]["upper"]).alias(m) for m in AMOUNT_MEASURES],
        F.coalesce(F.col("StdAmount"), F.lit(0.0)).alias("StdAmount"),
        "TransactionCount",
        CATEGORY,
        CHANNEL,
        elapsed_days(F.col("first_time"), F.col("last_time")).alias("TransactionSpan"),
        elapsed_days(F.col("last_time"), snap_lit).alias("Recency"),
        "Frequency",
        money.alias("Monetary"),
        label.cast("int").alias("is_high_risk"),
    )


def _committed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The commit log, or None before the first committed merge."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log/merge-*")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def upsert_customer_features(
    txn: DataFrame,
    manifest: DataFrame,
    state_dir: str,
    merges: int = 1,
    risk_percentile: float = 0.25,
) -> DataFrame:
    """Apply every not-yet-applied batch of ``txn`` to the state and return the current feature table.

    The pending batches are applied in ``merges`` ordered groups (one by
    default); each merge is committed on its own, so a stop loses at most
    the merge in flight. Re-running with batches already applied
    changes nothing.
    """
    spark = txn.sparkSession
    state_dir = state_dir.rstrip("/")
    log_table = _committed(spark, state_dir)
    commits = sorted((r["seq"], r["version"]) for r in log_table.collect()) if log_table is not None else []
    seq, version = commits[-1] if commits else (0, None)
    applied = spark.read.parquet(*[f"{v}/batches" for _, v in commits]) if commits else None
    pending, merges = pending_batches(txn, manifest, applied, merges)
    for merge in range(merges):
        group = pending.where(F.col("merge") == merge).select("batch_id")
        batch = txn.join(group, txn[BATCH].eqNullSafe(group["batch_id"]), "left_semi")
        customers, categories = batch_partials(batch), category_partials(batch)
        if version is not None:
            customers = merge_partials(spark.read.parquet(f"{version}/customers"), customers)
            categories = merge_categories(spark.read.parquet(f"{version}/categories"), categories)
        seq += 1
        version = f"{state_dir}/versions/{seq:08d}-{uuid.uuid4().hex[:12]}"
        customers.write.parquet(f"{version}/customers")
        categories.write.parquet(f"{version}/categories")
        group.write.parquet(f"{version}/batches")
        features = features_from_state(
            spark.read.parquet(f"{version}/customers"), spark.read.parquet(f"{version}/categories"), risk_percentile
        )
        write_features(features, f"{version}/features")
        entry = spark.createDataFrame([(seq, version)], LOG_SCHEMA).coalesce(1)
        entry.write.parquet(f"{state_dir}/log/merge-{seq:08d}-{uuid.uuid4().hex[:12]}")
        log.info("merge %d committed as %s", seq, version)
    if version is None:
        return features_from_state(batch_partials(txn), category_partials(txn), risk_percentile)
    return read_features(spark, f"{version}/features")
