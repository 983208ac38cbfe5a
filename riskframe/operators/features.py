"""Per-customer amount, category and activity features, and outlier capping.

The whole customer feature row (12 columns) is built from one customer
rollup (one shuffle of the transactions) plus a handful of table-wide
numbers - snapshot, fences, risk threshold - that are computed from the
rollup by distributed aggregations and applied back as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.quantiles import approx_quantiles, exact_quantiles, iqr_fences
from ..functions.timeutil import elapsed_days
from ..session import materialize
from ..sources.transactions import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, TIME
from .rfm import customer_rollup, rfm, rollup_measures, snapshot_time, with_snapshot

FEATURE_COLUMNS = [
    "CustomerId",
    "TotalAmount",
    "AvgAmount",
    "StdAmount",
    "TransactionCount",
    "ProductCategory",
    "ChannelId",
    "TransactionSpan",
    "Recency",
    "Frequency",
    "Monetary",
    "is_high_risk",
]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("CustomerId", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("AvgAmount", T.DoubleType()),
        T.StructField("StdAmount", T.DoubleType()),
        T.StructField("TransactionCount", T.LongType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("TransactionSpan", T.LongType()),
        T.StructField("Recency", T.LongType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", T.DoubleType()),
        T.StructField("is_high_risk", T.IntegerType()),
    ]
)

AMOUNT_MEASURES = ["TotalAmount", "AvgAmount"]


def amount_stats(txn: DataFrame) -> DataFrame:
    """Signed total (0 if none), mean, sample deviation and count of non-null amounts."""
    a = F.col(AMOUNT)
    return customer_rollup(
        txn,
        {
            "TotalAmount": F.coalesce(F.sum(a), F.lit(0.0)),
            "AvgAmount": F.avg(a),
            "StdAmount": F.stddev_samp(a),
            "TransactionCount": F.count(a),
        },
    )


def fill_std_amount(txn: DataFrame) -> DataFrame:
    """Sample deviation of amounts; 0 where it is undefined (fewer than two amounts)."""
    return customer_rollup(txn, {"StdAmount": F.coalesce(F.stddev_samp(AMOUNT), F.lit(0.0))})


def dominant_category(txn: DataFrame) -> DataFrame:
    """Commonest product category and channel; smallest value on a tie; 'unknown' if none.

    ``mode(c, true)`` keeps a bounded value->count map per customer on each
    mapper, so it combines map-side like a count.
    """
    return customer_rollup(
        txn,
        {
            "ProductCategory": F.coalesce(F.mode(CATEGORY, True), F.lit("unknown")),
            "ChannelId": F.coalesce(F.mode(CHANNEL, True), F.lit("unknown")),
        },
    )


def activity_span(txn: DataFrame) -> DataFrame:
    """First and last transaction time and the whole days between them."""
    return customer_rollup(txn, {"first_time": F.min(TIME), "last_time": F.max(TIME)}).withColumn(
        "TransactionSpan", elapsed_days(F.col("first_time"), F.col("last_time"))
    )


def clip(col: Column, lower: float | None, upper: float | None) -> Column:
    """Clip to [lower, upper]; null stays null (unlike least/greatest)."""
    if lower is None or upper is None:
        return col
    return F.when(col < F.lit(lower), F.lit(lower)).when(col > F.lit(upper), F.lit(upper)).otherwise(col)


def fences_of(customers: DataFrame, measures: list[str], approximate: bool = False) -> dict[str, dict]:
    """Quartiles and 1.5-IQR fences per measure over all customers' non-null values."""
    fn = approx_quantiles if approximate else exact_quantiles
    q = fn(customers, measures, [0.25, 0.75])
    return {m: iqr_fences(q[m]) for m in measures}


def fences_table(spark, fences: dict[str, dict]) -> DataFrame:
    """Fences as a small table: measure, n, q1, q3, lower, upper."""
    schema = "measure string, n bigint, q1 double, q3 double, lower double, upper double"
    rows = [
        (m, f["n"], f.get(0.25), f.get(0.75), f["lower"], f["upper"]) for m, f in fences.items()
    ]
    return spark.createDataFrame(rows, schema)


def cap_outliers(txn: DataFrame) -> DataFrame:
    """TotalAmount and AvgAmount clipped to their fences over all customers."""
    stats = materialize(amount_stats(txn))
    fences = fences_of(stats, AMOUNT_MEASURES)
    return stats.select(
        CUSTOMER,
        *[clip(F.col(m), fences[m]["lower"], fences[m]["upper"]).alias(m) for m in AMOUNT_MEASURES],
    )


def rfm_measure_fences(txn: DataFrame, approximate: bool = False) -> DataFrame:
    """Fences of TotalAmount, AvgAmount and gross Monetary, one row per measure."""
    measures = rollup_measures()
    customers = materialize(
        customer_rollup(
            txn,
            {
                "TotalAmount": measures["TotalAmount"],
                "AvgAmount": measures["AvgAmount"],
                "Monetary": measures["MonetaryGross"],
            },
        )
    )
    fences = fences_of(customers, ["TotalAmount", "AvgAmount", "Monetary"], approximate)
    return fences_table(txn.sparkSession, fences)


def iqr_outliers(txn: DataFrame) -> DataFrame:
    """Customers whose net Monetary lies strictly outside its fences, with the side."""
    net = materialize(rfm(txn, "net"))
    f = fences_of(net, ["Monetary"])["Monetary"]
    if f["lower"] is None:
        return net.select(CUSTOMER, "Monetary", F.lit(None).cast("string").alias("side")).limit(0)
    m = F.col("Monetary")
    return net.filter((m < f["lower"]) | (m > f["upper"])).select(
        CUSTOMER, "Monetary", F.when(m < f["lower"], "low").otherwise("high").alias("side")
    )


@dataclass
class FeatureStats:
    """Table-wide numbers the feature rows were built with."""

    fences: dict
    threshold: float | None
    customers: int


def customer_features(
    txn: DataFrame,
    snapshot: dt.datetime | str | None = None,
    risk_percentile: float = 0.25,
) -> tuple[DataFrame, FeatureStats]:
    """The 12-column customer feature table and the statistics behind it.

    TotalAmount and AvgAmount are capped at their 1.5-IQR fences; StdAmount
    is 0 where undefined; Recency, Frequency and gross Monetary as in the RFM
    table; ``is_high_risk`` = 1 when Monetary <= its ``risk_percentile``
    quantile over all customers (ties included).
    """
    rollup = materialize(customer_rollup(txn, rollup_measures()))
    snap = snapshot_time(txn, snapshot)
    q = exact_quantiles(rollup, ["TotalAmount", "AvgAmount", "MonetaryGross"], [0.25, 0.75, risk_percentile])
    fences = {m: iqr_fences(q[m]) for m in AMOUNT_MEASURES}
    threshold = q["MonetaryGross"][risk_percentile]
    money = F.col("MonetaryGross")
    label = F.lit(0) if threshold is None else (money <= F.lit(threshold)).cast("int")
    features = with_snapshot(rollup, snap).select(
        CUSTOMER,
        clip(F.col("TotalAmount"), fences["TotalAmount"]["lower"], fences["TotalAmount"]["upper"]).alias("TotalAmount"),
        clip(F.col("AvgAmount"), fences["AvgAmount"]["lower"], fences["AvgAmount"]["upper"]).alias("AvgAmount"),
        F.coalesce(F.col("StdAmount"), F.lit(0.0)).alias("StdAmount"),
        "TransactionCount",
        "ProductCategory",
        "ChannelId",
        elapsed_days(F.col("first_time"), F.col("last_time")).alias("TransactionSpan"),
        elapsed_days(F.col("last_time"), F.col("snapshot")).alias("Recency"),
        "Frequency",
        money.alias("Monetary"),
        label.cast("int").alias("is_high_risk"),
    )
    stats = FeatureStats(fences, threshold, q["MonetaryGross"]["n"])
    return features, stats


# Reference SQL (DuckDB) over the landed table ``txn_raw``.
_TXN = (
    "SELECT transaction_id, customer_id, transaction_start_time AS t,"
    " CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,"
    " product_category, channel_id FROM txn_raw"
)

AMOUNT_STATS_SQL = f"""
SELECT customer_id AS CustomerId, coalesce(sum(a), 0.0) AS TotalAmount, avg(a) AS AvgAmount,
       stddev_samp(a) AS StdAmount, count(a) AS TransactionCount
FROM ({_TXN}) x WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

FILL_STD_AMOUNT_SQL = f"""
SELECT customer_id AS CustomerId, coalesce(stddev_samp(a), 0.0) AS StdAmount
FROM ({_TXN}) x WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Mode with the smallest value on a tie, by counting then ranking.
_MODE = """
(SELECT customer_id, v FROM (
   SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, v) AS r
   FROM (SELECT customer_id, {col} AS v, count(*) AS c FROM txn_raw
         WHERE customer_id IS NOT NULL AND {col} IS NOT NULL GROUP BY 1, 2))
 WHERE r = 1)
"""

DOMINANT_CATEGORY_SQL = f"""
SELECT k.customer_id AS CustomerId, coalesce(p.v, 'unknown') AS ProductCategory,
       coalesce(c.v, 'unknown') AS ChannelId
FROM (SELECT DISTINCT customer_id FROM txn_raw WHERE customer_id IS NOT NULL) k
LEFT JOIN {_MODE.format(col='product_category')} p ON p.customer_id = k.customer_id
LEFT JOIN {_MODE.format(col='channel_id')} c ON c.customer_id = k.customer_id
"""

ACTIVITY_SPAN_SQL = """
SELECT customer_id AS CustomerId, min(transaction_start_time) AS first_time,
       max(transaction_start_time) AS last_time,
       CAST(floor((epoch_us(max(transaction_start_time)) - epoch_us(min(transaction_start_time)))
                  / 86400000000.0) AS BIGINT) AS TransactionSpan
FROM txn_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

_FENCE_ROW = """
SELECT '{name}' AS measure, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT {name} AS v FROM {src})
"""

_GROSS = "coalesce(sum(CASE WHEN a > 0 THEN a END), sum(CASE WHEN a < 0 THEN -a END), 0.0)"
_CUST_AMOUNTS = f"""
(SELECT customer_id, coalesce(sum(a), 0.0) AS TotalAmount, avg(a) AS AvgAmount,
        {_GROSS} AS Monetary
 FROM ({_TXN}) x WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

IQR_FENCES_SQL = " UNION ALL ".join(
    _FENCE_ROW.format(name=m, src=_CUST_AMOUNTS) for m in ["TotalAmount", "AvgAmount", "Monetary"]
)

CAP_OUTLIERS_SQL = f"""
WITH c AS {_CUST_AMOUNTS},
f AS (SELECT quantile_cont(TotalAmount, 0.25) AS t1, quantile_cont(TotalAmount, 0.75) AS t3,
             quantile_cont(AvgAmount, 0.25) AS a1, quantile_cont(AvgAmount, 0.75) AS a3 FROM c)
SELECT customer_id AS CustomerId,
  CASE WHEN TotalAmount < t1 - 1.5 * (t3 - t1) THEN t1 - 1.5 * (t3 - t1)
       WHEN TotalAmount > t3 + 1.5 * (t3 - t1) THEN t3 + 1.5 * (t3 - t1) ELSE TotalAmount END AS TotalAmount,
  CASE WHEN AvgAmount < a1 - 1.5 * (a3 - a1) THEN a1 - 1.5 * (a3 - a1)
       WHEN AvgAmount > a3 + 1.5 * (a3 - a1) THEN a3 + 1.5 * (a3 - a1) ELSE AvgAmount END AS AvgAmount
FROM c, f
"""

# The whole 12-column feature table.
CUSTOMER_FEATURES_SQL = f"""
WITH x AS ({_TXN}),
c AS (SELECT customer_id, coalesce(sum(a), 0.0) AS TotalAmount, avg(a) AS AvgAmount,
             coalesce(stddev_samp(a), 0.0) AS StdAmount, count(a) AS TransactionCount,
             min(t) AS first_time, max(t) AS last_time, count(transaction_id) AS Frequency,
             coalesce(sum(CASE WHEN a > 0 THEN a END), sum(CASE WHEN a < 0 THEN -a END), 0.0) AS Monetary
      FROM x WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT max(transaction_start_time) AS snap FROM txn_raw),
f AS (SELECT quantile_cont(TotalAmount, 0.25) AS t1, quantile_cont(TotalAmount, 0.75) AS t3,
             quantile_cont(AvgAmount, 0.25) AS a1, quantile_cont(AvgAmount, 0.75) AS a3,
             quantile_cont(Monetary, 0.25) AS m1 FROM c),
m AS ({DOMINANT_CATEGORY_SQL})
SELECT c.customer_id AS CustomerId,
  CASE WHEN TotalAmount < t1 - 1.5 * (t3 - t1) THEN t1 - 1.5 * (t3 - t1)
       WHEN TotalAmount > t3 + 1.5 * (t3 - t1) THEN t3 + 1.5 * (t3 - t1) ELSE TotalAmount END AS TotalAmount,
  CASE WHEN AvgAmount < a1 - 1.5 * (a3 - a1) THEN a1 - 1.5 * (a3 - a1)
       WHEN AvgAmount > a3 + 1.5 * (a3 - a1) THEN a3 + 1.5 * (a3 - a1) ELSE AvgAmount END AS AvgAmount,
  StdAmount, TransactionCount, m.ProductCategory, m.ChannelId,
  CAST(floor((epoch_us(last_time) - epoch_us(first_time)) / 86400000000.0) AS BIGINT) AS TransactionSpan,
  CAST(floor((epoch_us(snap) - epoch_us(last_time)) / 86400000000.0) AS BIGINT) AS Recency,
  Frequency, Monetary, CAST(Monetary <= m1 AS INTEGER) AS is_high_risk
FROM c CROSS JOIN s CROSS JOIN f JOIN m ON m.CustomerId = c.customer_id
"""

IQR_OUTLIERS_SQL = """
WITH r AS (SELECT customer_id AS CustomerId,
                  coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS Monetary
           FROM txn_raw WHERE customer_id IS NOT NULL GROUP BY customer_id),
f AS (SELECT quantile_cont(Monetary, 0.25) AS q1, quantile_cont(Monetary, 0.75) AS q3 FROM r)
SELECT CustomerId, Monetary, CASE WHEN Monetary < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM r, f WHERE Monetary < q1 - 1.5 * (q3 - q1) OR Monetary > q3 + 1.5 * (q3 - q1)
"""

JOIN_FEATURES_RFM_SQL = CUSTOMER_FEATURES_SQL
