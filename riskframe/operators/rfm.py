"""Recency, frequency and monetary (RFM) per customer.

All per-customer measures come out of a single ``groupBy(CustomerId).agg``:
one scan, one partial (map-side) aggregation, one shuffle by customer. Every
aggregate used is algebraic or has a bounded buffer, so a customer holding a
third of all rows is combined on each mapper before the shuffle and never
lands whole in one task.

The snapshot (reference time for Recency) is the latest transaction time of
the whole table, null-customer rows included. It is a one-column global
``max``: each scan task emits one partial row, and the single result is
broadcast back to the customer rows, so it costs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import elapsed_days
from ..sources.transactions import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, TIME, TXN_ID

RFM_COLUMNS = ["CustomerId", "Recency", "Frequency", "Monetary"]


def snapshot_time(txn: DataFrame, snapshot: dt.datetime | str | None = None) -> DataFrame:
    """One row, column ``snapshot``: the given override, else the latest time in the table."""
    if snapshot is not None:
        return txn.sparkSession.range(1).select(F.lit(snapshot).cast("timestamp").alias("snapshot"))
    return txn.agg(F.max(TIME).alias("snapshot"))


def gross_monetary(amount: Column) -> Column:
    """Aggregate: sum of positive amounts; if none, size of the negative sum; else 0."""
    pos = F.sum(F.when(amount > 0, amount))
    neg = F.sum(F.when(amount < 0, -amount))
    return F.coalesce(pos, neg, F.lit(0.0))


def net_monetary(amount: Column) -> Column:
    """Aggregate: signed sum of amounts, 0 when there is none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def customer_rollup(txn: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row per non-null customer with the given aggregate ``measures``."""
    return (
        txn.filter(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )


# Aggregates of the feature job, by output name.
def rollup_measures() -> dict[str, Column]:
    a = F.col(AMOUNT)
    return {
        "last_time": F.max(TIME),
        "first_time": F.min(TIME),
        "Frequency": F.count(TXN_ID),
        "MonetaryGross": gross_monetary(a),
        "MonetaryNet": net_monetary(a),
        "TotalAmount": F.coalesce(F.sum(a), F.lit(0.0)),
        "AvgAmount": F.avg(a),
        "StdAmount": F.stddev_samp(a),
        "TransactionCount": F.count(a),
        "ProductCategory": F.coalesce(F.mode(CATEGORY, True), F.lit("unknown")),
        "ChannelId": F.coalesce(F.mode(CHANNEL, True), F.lit("unknown")),
    }


def with_snapshot(customers: DataFrame, snap: DataFrame) -> DataFrame:
    """Attach the one-row snapshot to every row as a literal (no join, no shuffle).

    The single value is fetched once as epoch microseconds, so it comes back
    exactly, independent of any time zone.
    """
    micros = snap.select(F.unix_micros(F.col("snapshot")).alias("us")).collect()[0]["us"]
    value = F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(None).cast("timestamp")
    return customers.withColumn("snapshot", value)


def rfm(
    txn: DataFrame,
    monetary: str = "gross",
    snapshot: dt.datetime | str | None = None,
) -> DataFrame:
    """The RFM table: CustomerId, Recency, Frequency, Monetary.

    ``monetary="gross"`` is the feature job's definition (positive spend, or
    refund size for refund-only customers); ``"net"`` is the signed sum used
    for exploration. ``snapshot`` overrides the reference time; no rows are
    filtered by it, so an early snapshot gives negative Recency.
    """
    if monetary not in ("gross", "net"):
        raise ValueError("monetary must be 'gross' or 'net'")
    a = F.col(AMOUNT)
    money = gross_monetary(a) if monetary == "gross" else net_monetary(a)
    customers = customer_rollup(
        txn, {"last_time": F.max(TIME), "Frequency": F.count(TXN_ID), "Monetary": money}
    )
    return with_snapshot(customers, snapshot_time(txn, snapshot)).select(
        CUSTOMER,
        elapsed_days(F.col("last_time"), F.col("snapshot")).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def recency(txn: DataFrame, snapshot: dt.datetime | str | None = None) -> DataFrame:
    """Whole days from each customer's latest transaction to the snapshot."""
    customers = customer_rollup(txn, {"last_time": F.max(TIME)})
    return with_snapshot(customers, snapshot_time(txn, snapshot)).select(
        CUSTOMER, elapsed_days(F.col("last_time"), F.col("snapshot")).alias("Recency")
    )


def frequency(txn: DataFrame) -> DataFrame:
    """Rows with a non-null transaction id per customer; repeats all count."""
    return customer_rollup(txn, {"Frequency": F.count(TXN_ID)})


def monetary(txn: DataFrame, kind: str = "gross") -> DataFrame:
    """Per-customer Monetary, gross (feature job) or net (exploration)."""
    a = F.col(AMOUNT)
    money = gross_monetary(a) if kind == "gross" else net_monetary(a)
    return customer_rollup(txn, {"Monetary": money})


def elapsed_days_to_snapshot(txn: DataFrame, snapshot: dt.datetime | str | None = None) -> DataFrame:
    """Every transaction row with its whole days to the snapshot."""
    return with_snapshot(txn, snapshot_time(txn, snapshot)).select(
        F.col(TXN_ID).alias("transaction_id"),
        F.col(CUSTOMER).alias("customer_id"),
        F.col(TIME).alias("transaction_start_time"),
        elapsed_days(F.col(TIME), F.col("snapshot")).alias("days"),
    )


def preview(rfm_table: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` RFM rows in customer order (a top-k: each task keeps k)."""
    return rfm_table.orderBy(CUSTOMER).limit(rows)


# Reference SQL (DuckDB) for the RFM family, over the landed table ``txn_raw``.
_DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"
_TXN = (
    "SELECT transaction_id, customer_id, transaction_start_time AS t,"
    " CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,"
    " product_category, channel_id FROM txn_raw"
)
_SNAP = "(SELECT max(transaction_start_time) AS s FROM txn_raw)"
_GROSS = (
    "coalesce(sum(CASE WHEN a > 0 THEN a END), sum(CASE WHEN a < 0 THEN -a END), 0.0)"
)

SNAPSHOT_TIME_SQL = f"SELECT s AS snapshot FROM {_SNAP}"

RFM_GROSS_SQL = f"""
SELECT customer_id AS CustomerId, {_DAYS.format(a='max(t)', b='any_value(s)')} AS Recency,
       count(transaction_id) AS Frequency, {_GROSS} AS Monetary
FROM ({_TXN}) x CROSS JOIN {_SNAP} snap
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RFM_NET_SQL = f"""
SELECT customer_id AS CustomerId, {_DAYS.format(a='max(t)', b='any_value(s)')} AS Recency,
       count(transaction_id) AS Frequency, coalesce(sum(a), 0.0) AS Monetary
FROM ({_TXN}) x CROSS JOIN {_SNAP} snap
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RFM_AT_SNAPSHOT_SQL = f"""
SELECT customer_id AS CustomerId,
       {_DAYS.format(a='max(t)', b="TIMESTAMPTZ '2025-04-01 00:00:00+00'")} AS Recency,
       count(transaction_id) AS Frequency, {_GROSS} AS Monetary
FROM ({_TXN}) x WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RECENCY_SQL = f"SELECT CustomerId, Recency FROM ({RFM_GROSS_SQL})"
FREQUENCY_SQL = f"SELECT CustomerId, Frequency FROM ({RFM_GROSS_SQL})"
MONETARY_GROSS_SQL = f"SELECT CustomerId, Monetary FROM ({RFM_GROSS_SQL})"
MONETARY_NET_SQL = f"SELECT CustomerId, Monetary FROM ({RFM_NET_SQL})"
PREVIEW_RFM_SQL = f"SELECT * FROM ({RFM_NET_SQL}) ORDER BY CustomerId LIMIT 5"

ELAPSED_DAYS_SQL = f"""
SELECT transaction_id, customer_id, transaction_start_time,
       {_DAYS.format(a='transaction_start_time', b='s')} AS days
FROM txn_raw CROSS JOIN {_SNAP} snap
"""
