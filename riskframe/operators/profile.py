"""Profiling aggregations behind the exploration charts.

Each chart of the exploration workflow becomes the Spark aggregation that
computes the numbers behind it: column profile, numeric summary, histograms,
kernel density curves, box-plot numbers, 2-D bin counts, correlations and
category counts. All are single passes (plus the distributed quantile passes
where quartiles are needed) that return small tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.quantiles import exact_quantiles, iqr_fences
from ..sources.transactions import RAW_SCHEMA, nan_to_null

RFM_MEASURES = ["Recency", "Frequency", "Monetary"]
NUMERIC_RAW = ["batch_id", "country_code", "amount", "value", "pricing_strategy", "fraud_result"]
BINS = 30
GRID_POINTS = 200


def _clean(raw: DataFrame, name: str):
    c = F.col(name)
    if isinstance(raw.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return nan_to_null(c)
    return c


def profile_columns(raw: DataFrame) -> DataFrame:
    """column, data_type, rows, non_null, nulls for every column (NaN counts as null)."""
    names = raw.columns
    row = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_clean(raw, n)).alias(n) for n in names],
    )
    long = row.unpivot("__rows", names, "column", "non_null")
    types = F.create_map(
        *[x for n in names for x in (F.lit(n), F.lit(raw.schema[n].dataType.simpleString()))]
    )
    return long.select(
        "column",
        types[F.col("column")].alias("data_type"),
        F.col("__rows").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("__rows") - F.col("non_null")).cast("bigint").alias("nulls"),
    )


def describe_numeric(raw: DataFrame, columns: Sequence[str] = NUMERIC_RAW) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per numeric column."""
    columns = list(columns)
    cleaned = raw.select(*[_clean(raw, c).cast("double").alias(c) for c in columns])
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]
    moments = cleaned.agg(*aggs).collect()[0]
    q = exact_quantiles(cleaned, columns, [0.25, 0.5, 0.75])
    rows = []
    for j, c in enumerate(columns):
        n, mean, std, lo, hi = moments[5 * j : 5 * j + 5]
        rows.append((c, n, mean, std, lo, q[c][0.25], q[c][0.5], q[c][0.75], hi))
    schema = (
        "column string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return raw.sparkSession.createDataFrame(rows, schema)


def _long(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(measure, value) rows for the non-null values of each measure."""
    return table.unpivot([], list(measures), "measure", "value").select(
        "measure", F.col("value").cast("double").alias("value")
    ).filter(F.col("value").isNotNull())


def bin_ranges(table: DataFrame, measures: Sequence[str], bins: int = BINS) -> DataFrame:
    """Per measure: lo, width of ``bins`` equal bins from min to max (a constant
    range is widened by 0.5 each way), plus n, mean and sample deviation."""
    stats = _long(table, measures).groupBy("measure").agg(
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.count("value").alias("n"),
        F.stddev_samp("value").alias("std"),
    )
    same = F.col("vmin") == F.col("vmax")
    lo = F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi = F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    return stats.select("measure", "n", "std", "vmin", "vmax", lo.alias("lo"), ((hi - lo) / bins).alias("w"))


def bin_index(value, lo, w, bins: int = BINS):
    """1-based equal-width bin of ``value``; the maximum falls in the last bin.

    Bin i starts at ``lo + (i - 1) * w``. Division may round a value on an edge
    into the bin below, so the guess is checked against the edges themselves.
    """
    guess = F.floor((value - lo) / w)
    moved = F.when(value >= lo + (guess + 1) * w, guess + 1).when(value < lo + guess * w, guess - 1).otherwise(guess)
    # least() passes over nulls, which would put a missing value in the last bin
    return F.when(value.isNotNull(), F.least(moved + 1, F.lit(bins))).cast("int")


def histogram(table: DataFrame, measures: Sequence[str] = RFM_MEASURES, bins: int = BINS) -> DataFrame:
    """measure, bin, lo, hi, count: all ``bins`` bins per measure, empty ones as 0."""
    ranges = bin_ranges(table, measures, bins)
    counts = (
        _long(table, measures)
        .join(F.broadcast(ranges.select("measure", "lo", "w")), "measure")
        .groupBy("measure", bin_index(F.col("value"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .count()
    )
    all_bins = ranges.select(
        "measure", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return (
        all_bins.join(counts, ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def density_curve(
    table: DataFrame, measures: Sequence[str] = RFM_MEASURES, points: int = GRID_POINTS, bins: int = BINS
) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points from min to max, scaled to
    histogram counts (n * bin width). Bandwidth: sample deviation * n^(-1/5).

    Each task adds up the kernels of its own values at all grid points, so it
    returns ``points`` sums per measure however many values there are.
    """
    ranges = {r["measure"]: r for r in bin_ranges(table, measures, bins).where("n >= 2 AND std > 0").collect()}
    grid = {m: np.linspace(r["vmin"], r["vmax"], points) for m, r in ranges.items()}
    width = {m: r["std"] * r["n"] ** -0.2 for m, r in ranges.items()}

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {m: np.zeros(points) for m in grid}
        for batch in batches:
            for m, x in grid.items():
                values = batch.column(m).drop_null().to_numpy(zero_copy_only=False)
                for start in range(0, len(values), 1000):
                    z = (x - values[start:start + 1000, None]) / width[m]
                    sums[m] += np.exp(-z * z / 2).sum(axis=0)
        for m, k in sums.items():
            yield pa.RecordBatch.from_pydict({"measure": [m] * points, "point": np.arange(points, dtype=np.int32), "k": k})

    sums = table.select(*[F.col(m).cast("double").alias(m) for m in measures]).mapInArrow(kernels, "measure string, point int, k double")
    rows = [
        (m, i, float(x), (r["vmax"] - r["vmin"]) / bins / (width[m] * math.sqrt(2 * math.pi)))
        for m, r in ranges.items()
        for i, x in enumerate(grid[m])
    ]
    scales = table.sparkSession.createDataFrame(rows, "measure string, point int, x double, scale double")
    total = sums.groupBy("measure", "point").agg(F.sum("k").alias("k"))
    return total.join(F.broadcast(scales), ["measure", "point"]).select("measure", "point", "x", (F.col("scale") * F.col("k")).alias("density"))


def box_summary(table: DataFrame, measures: Sequence[str] = RFM_MEASURES) -> DataFrame:
    """measure, n, q1, median, q3, whisker_low, whisker_high, outliers."""
    measures = list(measures)
    q = exact_quantiles(table, measures, [0.25, 0.5, 0.75])
    aggs = []
    for m in measures:
        f = iqr_fences(q[m])
        x = F.col(m)
        if f["lower"] is None:
            aggs += [F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(0).cast("bigint")]
            continue
        inside = (x >= F.lit(f["lower"])) & (x <= F.lit(f["upper"]))
        aggs += [
            F.min(F.when(inside, x)).cast("double"),
            F.max(F.when(inside, x)).cast("double"),
            F.count_if((x < F.lit(f["lower"])) | (x > F.lit(f["upper"]))),
        ]
    row = table.agg(*aggs).collect()[0]
    rows = [
        (m, q[m]["n"], q[m][0.25], q[m][0.5], q[m][0.75], row[3 * i], row[3 * i + 1], row[3 * i + 2])
        for i, m in enumerate(measures)
    ]
    schema = (
        "measure string, n bigint, q1 double, median double, q3 double, "
        "whisker_low double, whisker_high double, outliers bigint"
    )
    return table.sparkSession.createDataFrame(rows, schema)


def pair_density(table: DataFrame, measures: Sequence[str] = RFM_MEASURES, bins: int = BINS) -> DataFrame:
    """measure_x, measure_y, bin_x, bin_y, count for each pair; non-empty cells only."""
    measures = list(measures)
    ranges = bin_ranges(table, measures, bins).collect()
    rng = {r["measure"]: (r["lo"], r["w"]) for r in ranges}
    binned = table.select(
        *[
            (bin_index(F.col(m).cast("double"), F.lit(rng[m][0]), F.lit(rng[m][1]), bins) if m in rng
             else F.lit(None).cast("int")).alias(m)
            for m in measures
        ]
    )
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1 :]]
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("measure_x"), F.lit(b).alias("measure_y"),
                         F.col(a).alias("bin_x"), F.col(b).alias("bin_y"))
                for a, b in pairs
            ]
        )
    )
    return (
        binned.select(cells.alias("c"))
        .select("c.*")
        .filter(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
        .groupBy("measure_x", "measure_y", "bin_x", "bin_y")
        .count()
    )


def correlation_matrix(table: DataFrame, measures: Sequence[str] = RFM_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    Null when fewer than two such rows or either side is constant there
    (``corr`` itself would divide by zero under ANSI mode).
    """
    measures = list(measures)
    aggs = []
    for a in measures:
        for b in measures:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
            n = F.regr_count(y, x)
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy)
            aggs.append(F.when(defined, r).alias(f"{a}|{b}"))
    row = table.agg(*aggs)
    return row.unpivot([], row.columns, "pair", "corr").select(
        F.split("pair", r"\|")[0].alias("measure_x"),
        F.split("pair", r"\|")[1].alias("measure_y"),
        F.col("corr").cast("double").alias("corr"),
    )


def category_counts(raw: DataFrame, columns: Sequence[str] = ("product_category", "channel_id")) -> DataFrame:
    """column, value, count: transactions per non-null value as stored."""
    return (
        raw.select(*columns)
        .unpivot([], list(columns), "column", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .count()
    )


# Reference SQL (DuckDB) over ``txn_raw``.
_NET_RFM = """
(SELECT customer_id AS CustomerId,
        CAST(floor((epoch_us(any_value(s)) - epoch_us(max(transaction_start_time))) / 86400000000.0) AS BIGINT) AS Recency,
        count(transaction_id) AS Frequency,
        coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS Monetary
 FROM txn_raw CROSS JOIN (SELECT max(transaction_start_time) AS s FROM txn_raw) snap
 WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column, '{f.dataType.simpleString()}' AS data_type, count(*) AS rows, "
    + (
        f"count(CASE WHEN NOT isnan({f.name}) THEN 1 END)"
        if f.name == "amount"
        else f"count({f.name})"
    )
    + " AS non_null, rows - non_null AS nulls FROM txn_raw"
    for f in RAW_SCHEMA.fields
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE) AS v FROM txn_raw)"""
    for c in NUMERIC_RAW
)

_RFM_LONG = f"""
(SELECT measure, value FROM (
   SELECT 'Recency' AS measure, CAST(Recency AS DOUBLE) AS value FROM {_NET_RFM}
   UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM {_NET_RFM}
   UNION ALL SELECT 'Monetary', Monetary FROM {_NET_RFM}) WHERE value IS NOT NULL)
"""

_RANGES = f"""
(SELECT measure, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        (CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END
         - CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END) / 30 AS w
 FROM {_RFM_LONG} GROUP BY measure)
"""

HISTOGRAM_RFM_SQL = f"""
WITH r AS {_RANGES},
c AS (SELECT l.measure, CAST(1 + (SELECT count(*) FROM range(1, 30) e(i) WHERE lo + i * w <= value) AS INTEGER) AS bin, count(*) AS n
      FROM {_RFM_LONG} l JOIN r USING (measure) GROUP BY 1, 2)
SELECT r.measure, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lo, lo + b.bin * w AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM r CROSS JOIN range(1, 31) b(bin) LEFT JOIN c ON c.measure = r.measure AND c.bin = b.bin
"""

CATEGORY_COUNTS_SQL = """
SELECT 'product_category' AS column, product_category AS value, count(*) AS count
FROM txn_raw WHERE product_category IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'channel_id', channel_id, count(*) FROM txn_raw WHERE channel_id IS NOT NULL GROUP BY 2
"""

BOX_SUMMARY_RFM_SQL = f"""
WITH q AS (SELECT measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                  quantile_cont(value, 0.75) AS q3 FROM {_RFM_LONG} GROUP BY measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.measure, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN value >= lower AND value <= upper THEN value END) AS whisker_low,
       max(CASE WHEN value >= lower AND value <= upper THEN value END) AS whisker_high,
       count(CASE WHEN value < lower OR value > upper THEN 1 END) AS outliers
FROM f JOIN {_RFM_LONG} l USING (measure) GROUP BY f.measure
"""

CORRELATION_MATRIX_RFM_SQL = f"""
WITH r AS {_NET_RFM}, m(name) AS (VALUES ('Recency'), ('Frequency'), ('Monetary')),
p AS (SELECT a.name AS measure_x, b.name AS measure_y FROM m a CROSS JOIN m b),
v AS (SELECT p.measure_x, p.measure_y,
        CASE p.measure_x WHEN 'Recency' THEN CAST(Recency AS DOUBLE) WHEN 'Frequency' THEN CAST(Frequency AS DOUBLE) ELSE Monetary END AS x,
        CASE p.measure_y WHEN 'Recency' THEN CAST(Recency AS DOUBLE) WHEN 'Frequency' THEN CAST(Frequency AS DOUBLE) ELSE Monetary END AS y
      FROM p CROSS JOIN r)
SELECT measure_x, measure_y,
  CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN CASE WHEN measure_x = measure_y THEN 1.0 ELSE corr(y, x) END END AS corr
FROM v GROUP BY measure_x, measure_y
"""

PAIR_DENSITY_RFM_SQL = f"""
WITH r AS {_RANGES}, n AS {_NET_RFM},
e AS (SELECT
  max(lo) FILTER (measure = 'Recency') AS lo_r, max(w) FILTER (measure = 'Recency') AS w_r,
  max(lo) FILTER (measure = 'Frequency') AS lo_f, max(w) FILTER (measure = 'Frequency') AS w_f,
  max(lo) FILTER (measure = 'Monetary') AS lo_m, max(w) FILTER (measure = 'Monetary') AS w_m
  FROM r),
b AS (SELECT
  CASE WHEN Recency IS NOT NULL THEN CAST(1 + len([i for i in range(1, 30) if lo_r + i * w_r <= Recency]) AS INTEGER) END AS br,
  CASE WHEN Frequency IS NOT NULL THEN CAST(1 + len([i for i in range(1, 30) if lo_f + i * w_f <= Frequency]) AS INTEGER) END AS bf,
  CASE WHEN Monetary IS NOT NULL THEN CAST(1 + len([i for i in range(1, 30) if lo_m + i * w_m <= Monetary]) AS INTEGER) END AS bm
  FROM n CROSS JOIN e)
SELECT 'Recency' AS measure_x, 'Frequency' AS measure_y, br AS bin_x, bf AS bin_y, count(*) AS count FROM b WHERE br IS NOT NULL AND bf IS NOT NULL GROUP BY 3, 4
UNION ALL SELECT 'Recency', 'Monetary', br, bm, count(*) FROM b WHERE br IS NOT NULL AND bm IS NOT NULL GROUP BY 3, 4
UNION ALL SELECT 'Frequency', 'Monetary', bf, bm, count(*) FROM b WHERE bf IS NOT NULL AND bm IS NOT NULL GROUP BY 3, 4
"""

DENSITY_CURVE_RFM_SQL = f"""
WITH s AS (SELECT measure, count(*) AS n, min(value) AS vmin, max(value) AS vmax,
                  stddev_samp(value) * pow(count(*), -0.2) AS h FROM {_RFM_LONG} GROUP BY measure HAVING count(*) >= 2),
g AS (SELECT s.*, CAST(p.point AS INTEGER) AS point, vmin + p.point * (vmax - vmin) / 199 AS x
      FROM s CROSS JOIN range(0, 200) p(point) WHERE h > 0)
SELECT g.measure, g.point, any_value(g.x) AS x,
       any_value(g.n) * (any_value(g.vmax) - any_value(g.vmin)) / 30
       * sum(exp(-((g.x - l.value) / g.h) * ((g.x - l.value) / g.h) / 2) / (g.h * sqrt(2 * pi()))) / any_value(g.n) AS density
FROM g JOIN {_RFM_LONG} l USING (measure) GROUP BY g.measure, g.point
"""
