"""Seeded, label-stratified hold-out split and cross-validation folds; class weights.

Rows are ordered within each class by ``md5("<seed>:<key>")`` (then key), a
seeded random order that is the same on every run and partitioning. Exact
per-class ranks are computed without a class-wide window, which would put a
whole class into one task: rows are hashed into ``buckets`` by the hash
prefix, counted per (class, bucket), the small count table gives each bucket
its offset, and a window ranks rows within each (class, bucket) only. Hash
buckets are uniform by construction, so no bucket is hot.

The test set takes the first ``m_c`` ranks of class c, where m = ceil(0.2 n)
is shared among classes in proportion to size by largest remainder (larger
class first on a tie). Training rows of class c are ranks m_c, m_c + 1, ...;
fold = (rank - m_c) mod 5, so fold sizes within a class differ by at most 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
ROWS_PER_BUCKET = 200_000


def seeded_hash(key: str, seed: int = SEED) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def class_ranks(df: DataFrame, label: str, key: str, seed: int = SEED) -> DataFrame:
    """Adds ``rank`` (0-based) of each row within its class in seeded hash order."""
    h = seeded_hash(key, seed)
    n = df.count()
    buckets = max(1, min(65536, n // ROWS_PER_BUCKET + 1))
    prefix = F.conv(F.substring(h, 1, 4), 16, 10).cast("bigint")
    hashed = df.withColumn("_h", h).withColumn("_b", (prefix * buckets / 65536).cast("int"))
    counts = hashed.groupBy(label, "_b").count()
    w_off = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("count").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (
        hashed.join(F.broadcast(offsets), [label, "_b"])
        .withColumn("rank", (F.col("_off") + F.row_number().over(w) - 1).cast("bigint"))
        .drop("_h", "_b", "_off")
    )


def test_quota(class_counts: dict[int, int], test_fraction_num: int = 1, test_fraction_den: int = 5) -> dict[int, int]:
    """Per-class test sizes: m = ceil(n * num / den) shared by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    m = -(-n * test_fraction_num // test_fraction_den)
    base = {c: m * k // n for c, k in class_counts.items()}
    rem = {c: m * k % n for c, k in class_counts.items()}
    left = m - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rem[c], -class_counts[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "is_high_risk", key: str = "CustomerId",
                     seed: int = SEED, folds: int = 5) -> DataFrame:
    """Adds ``split`` ('test' or 'train') and ``fold`` (0..folds-1 for train rows, else null)."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if None in counts:
        raise ValueError(f"{label} has null values")
    quota = test_quota(counts)
    q = F.create_map(*[x for c, v in quota.items() for x in (F.lit(c), F.lit(v))]) if quota else None
    ranked = class_ranks(df, label, key, seed)
    if q is None:
        return ranked.withColumn("split", F.lit("train")).withColumn("fold", F.lit(None).cast("int")).drop("rank")
    m_c = q[F.col(label)]
    is_test = F.col("rank") < m_c
    return (
        ranked.withColumn("split", F.when(is_test, "test").otherwise("train"))
        .withColumn("fold", F.when(~is_test, F.pmod(F.col("rank") - m_c, F.lit(folds))).cast("int"))
        .drop("rank")
    )


def class_weights(train: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """is_high_risk, rows, weight = n / (classes * n_c), ratio = w1 / w0 (null if a class is absent).

    One aggregation; only the per-class counts (one row per class) reach the
    driver.
    """
    counts = {r[label]: r["rows"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect()}
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * nc) for c, nc in counts.items()}
    ratio = weights[1] / weights[0] if 0 in weights and 1 in weights else None
    rows = [(c, counts[c], weights[c], ratio) for c in sorted(counts, key=lambda v: (v is None, v))]
    return train.sparkSession.createDataFrame(rows, f"{label} int, rows bigint, weight double, ratio double")


def balanced_weight_column(train: DataFrame, label: str = "is_high_risk") -> Column:
    """Row weight expression n / (classes * n_c) from the training rows' class counts."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    expr = None
    for c, nc in counts.items():
        w = n / (k * nc)
        expr = F.when(F.col(label) == c, F.lit(w)) if expr is None else expr.when(F.col(label) == c, F.lit(w))
    return expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0)


def positive_ratio(train: DataFrame, label: str = "is_high_risk") -> float:
    """Weight of class 1 over weight of class 0 (= n_0 / n_1); 1 when a class is absent."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    if counts.get(1) and counts.get(0):
        return counts[0] / counts[1]
    return 1.0


def distinct_labels(train: DataFrame, label: str = "is_high_risk") -> DataFrame:
    return train.select(label).distinct().orderBy(label)


def split_sql(features_sql: str) -> str:
    """Reference SQL for the split over a feature-table query (DuckDB)."""
    return f"""
WITH f AS ({features_sql}),
c AS (SELECT is_high_risk, count(*) AS k FROM f GROUP BY 1),
t AS (SELECT sum(k) AS n, CAST(ceil(sum(k) / 5.0) AS BIGINT) AS m FROM c),
b AS (SELECT is_high_risk, k, (m * k) // n AS base, (m * k) % n AS rem, m FROM c, t),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, k DESC, is_high_risk) AS pick,
             m - sum(base) OVER () AS extra FROM b),
q AS (SELECT is_high_risk, base + CASE WHEN pick <= extra THEN 1 ELSE 0 END AS quota FROM o),
r AS (SELECT CustomerId, f.is_high_risk,
             row_number() OVER (PARTITION BY f.is_high_risk ORDER BY md5('42:' || CustomerId), CustomerId) - 1 AS rnk
      FROM f)
SELECT CustomerId, CAST(r.is_high_risk AS INTEGER) AS is_high_risk,
       CASE WHEN rnk < quota THEN 'test' ELSE 'train' END AS split,
       CASE WHEN rnk >= quota THEN CAST((rnk - quota) % 5 AS INTEGER) END AS fold
FROM r JOIN q USING (is_high_risk)
"""
