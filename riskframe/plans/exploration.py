"""The exploration job: every number behind the transaction notebook's charts, written once.

The raw table is scanned for the column profile, the numeric description and
the category counts; the net RFM table is rolled up once and checkpointed,
and every distribution, the outlier list, the correlations, the k = 3
segments and the cluster label are computed from that copy. Each report is
written as its own Parquet table under one output folder, so a lost executor
or a failed later step never costs the earlier reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, rfm, segments
from ..operators.features import fences_of
from ..session import materialize, new_output_dir
from .tables import raw_transactions, transactions


def net_outliers(net: DataFrame) -> DataFrame:
    """Customers whose net Monetary lies strictly outside its 1.5-IQR fences."""
    f = fences_of(net, ["Monetary"])["Monetary"]
    m = F.col("Monetary")
    if f["lower"] is None:
        return net.select("CustomerId", "Monetary", F.lit(None).cast("string").alias("side")).limit(0)
    return net.filter((m < f["lower"]) | (m > f["upper"])).select(
        "CustomerId", "Monetary", F.when(m < f["lower"], "low").otherwise("high").alias("side")
    )


def explore(raw: DataFrame, txn: DataFrame, out_dir: str, k: int = 3) -> DataFrame:
    """Write every exploration report under ``out_dir``; one row per report: name, rows, path."""
    spark = txn.sparkSession
    net = materialize(rfm.rfm(txn, "net"))
    labelled = materialize(segments.label_by_cluster(net, k=k))
    with_cluster = net.join(labelled.select("CustomerId", "Cluster"), "CustomerId", "left")
    cluster_means = segments.cluster_profile(with_cluster)
    reports = {
        "profile_columns": profile.profile_columns(raw),
        "describe_numeric": profile.describe_numeric(raw),
        "category_counts": profile.category_counts(raw),
        "rfm_net": net,
        "histogram_rfm": profile.histogram(net),
        "density_curve_rfm": profile.density_curve(net),
        "box_summary_rfm": profile.box_summary(net),
        "pair_density_rfm": profile.pair_density(net),
        "correlation_matrix_rfm": profile.correlation_matrix(net),
        "iqr_outliers": net_outliers(net),
        "cluster_profile": cluster_means,
        "lowest_value_cluster": segments.lowest_value_cluster(cluster_means),
        "label_by_cluster": labelled,
    }
    summary = []
    for name, table in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(path)
        summary.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(summary, "report string, rows bigint, path string")


def explore_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore(raw_transactions(spark, tables_dir), transactions(spark, tables_dir),
                   new_output_dir(spark, "exploration"))
