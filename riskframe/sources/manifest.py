"""Ingest batch manifest and batch reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .transactions import check_schema

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    check_schema(df, MANIFEST_SCHEMA, "batch_manifest")
    return df.select(*[f.name for f in MANIFEST_SCHEMA.fields])


def batch_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Declared versus landed rows per batch, with a verdict.

    Both sides are reduced to one row per batch before the join (the landed
    count is a map-side combined count), so the join shuffles batch-sized
    rows, never transactions. verdict: missing_manifest, no_rows, match,
    short or excess.
    """
    landed = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    declared = manifest.groupBy("batch_id").agg(
        F.max("declared_rows").alias("declared_rows"),
        F.count(F.lit(1)).alias("manifest_copies"),
        F.max("received_at").alias("received_at"),
    )
    j = declared.join(landed, "batch_id", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    copies = F.coalesce(F.col("manifest_copies"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(copies == 0, "missing_manifest")
        .when(landed_rows == 0, "no_rows")
        .when(landed_rows == F.col("declared_rows"), "match")
        .when(landed_rows < F.col("declared_rows"), "short")
        .otherwise("excess")
    )
    return j.select(
        "batch_id", "declared_rows", landed_rows.alias("landed_rows"), copies.alias("manifest_copies"),
        "received_at", verdict.alias("verdict"),
    )


BATCH_RECONCILIATION_SQL = """
WITH l AS (SELECT batch_id, count(*) AS landed_rows FROM txn_raw GROUP BY batch_id),
d AS (SELECT batch_id, max(declared_rows) AS declared_rows, count(*) AS manifest_copies,
             max(received_at) AS received_at FROM batch_manifest GROUP BY batch_id)
SELECT coalesce(d.batch_id, l.batch_id) AS batch_id, d.declared_rows,
       coalesce(l.landed_rows, 0) AS landed_rows, coalesce(d.manifest_copies, 0) AS manifest_copies,
       d.received_at,
       CASE WHEN d.batch_id IS NULL THEN 'missing_manifest'
            WHEN coalesce(l.landed_rows, 0) = 0 THEN 'no_rows'
            WHEN l.landed_rows = d.declared_rows THEN 'match'
            WHEN l.landed_rows < d.declared_rows THEN 'short' ELSE 'excess' END AS verdict
FROM d FULL OUTER JOIN l ON d.batch_id = l.batch_id
"""
