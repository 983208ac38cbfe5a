"""Distributed exact and approximate quantiles.

``F.percentile`` is exact but merges every distinct value of the column into
one task's hash map: fine for thousands of customers, fatal for billions.
``exact_quantiles`` gets the same answer with bounded per-task state:

1. one aggregation pass computes ``n`` and a Greenwald-Khanna sketch
   (``percentile_approx``) per column, giving a narrow value bracket around
   each wanted rank;
2. a second pass counts the values below each bracket and groups the values
   inside it by distinct value (map-side combined, so ties cost nothing);
3. a window per bracket ranks the few distinct in-bracket values and picks
   the two neighbours of position ``q (n - 1)``, which are interpolated
   linearly (the common "type 7" definition).

If a bracket misses its rank (possible only when the sketch's guarantee is
loose on tiny inputs), that bracket is recomputed open-ended, so the result
is always exact. Only one or two numbers per (column, quantile) reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy for the bracketing pass; rank error <= n / ACCURACY.
ACCURACY = 50_000
# Half-width of a bracket, in quantile units: several times the sketch error.
_HALF_WIDTH = 4.0 / ACCURACY


def interpolate(lo: float, hi: float, frac: float) -> float:
    """Linear interpolation between two neighbouring sorted values."""
    if frac == 0.0 or lo == hi:
        return lo
    return lo + (hi - lo) * frac


def _bracket_pass(df: DataFrame, specs: list[tuple[str, float, int, float | None, float | None]]):
    """Return {(column, q): (below, [(value, count), ...] around the wanted ranks)}.

    ``specs`` rows are (column, q, n, lo, hi); a None bound is open.
    """
    below_exprs = []
    entries = []
    for i, (col, _q, _n, lo, hi) in enumerate(specs):
        x = F.col(col)
        below = x < F.lit(lo) if lo is not None else F.lit(False)
        below_exprs.append(F.count_if(x.isNotNull() & below).alias(f"b{i}"))
        inside = x.isNotNull()
        if lo is not None:
            inside = inside & (x >= F.lit(lo))
        if hi is not None:
            inside = inside & (x <= F.lit(hi))
        entries.append(F.when(inside, F.struct(F.lit(i).alias("k"), x.cast("double").alias("v"))))
    below_row = df.agg(*below_exprs).collect()[0]

    hits = (
        df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .select("e.k", "e.v")
        .groupBy("k", "v")
        .count()
    )
    w = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hits.withColumn("cum", F.sum("count").over(w))
    # Keep only the distinct values covering the two wanted ranks of each bracket.
    wanted = []
    for i, (_col, q, n, _lo, _hi) in enumerate(specs):
        pos = q * (n - 1)
        r0 = int(math.floor(pos))
        r1 = min(r0 + 1, n - 1)
        b = below_row[f"b{i}"]
        for r in {r0, r1}:
            # rows before this value < r - b + 1 <= rows through this value
            wanted.append(
                (F.col("k") == i)
                & (F.col("cum") - F.col("count") <= F.lit(r - b))
                & (F.col("cum") > F.lit(r - b))
            )
    cond = wanted[0]
    for c in wanted[1:]:
        cond = cond | c
    picked = ranked.filter(cond).select("k", "v", "cum", "count").collect()
    out = {}
    for i, (col, q, n, _lo, _hi) in enumerate(specs):
        rows = sorted((r["v"], r["cum"], r["count"]) for r in picked if r["k"] == i)
        out[(col, q)] = (below_row[f"b{i}"], rows)
    return out


def _value_at(rank: int, below: int, rows) -> float | None:
    for v, cum, count in rows:
        if below + cum - count <= rank < below + cum:
            return v
    return None


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, dict]:
    """Exact linearly interpolated quantiles of numeric columns, computed distributed.

    Returns ``{column: {"n": count, q: value, ...}}``; values are None when
    the column has no non-null value. Nulls (and only nulls) are skipped.
    """
    columns = list(columns)
    probs = list(probs)
    bounds = sorted({min(1.0, max(0.0, q + d)) for q in probs for d in (-_HALF_WIDTH, _HALF_WIDTH)})
    aggs = []
    for j, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(F.count(x).alias(f"n{j}"))
        aggs.append(F.percentile_approx(x, bounds, ACCURACY).alias(f"a{j}"))
    first = df.agg(*aggs).collect()[0]

    result: dict[str, dict] = {}
    specs = []
    for j, c in enumerate(columns):
        n = first[f"n{j}"]
        result[c] = {"n": n}
        if n == 0:
            for q in probs:
                result[c][q] = None
            continue
        approx = dict(zip(bounds, first[f"a{j}"]))
        for q in probs:
            lo = approx[min(1.0, max(0.0, q - _HALF_WIDTH))]
            hi = approx[min(1.0, max(0.0, q + _HALF_WIDTH))]
            specs.append((c, q, n, lo, hi))

    pending = specs
    for attempt in range(2):
        if not pending:
            break
        found = _bracket_pass(df, pending)
        retry = []
        for c, q, n, lo, hi in pending:
            below, rows = found[(c, q)]
            pos = q * (n - 1)
            r0 = int(math.floor(pos))
            r1 = min(r0 + 1, n - 1)
            v0, v1 = _value_at(r0, below, rows), _value_at(r1, below, rows)
            if v0 is None or v1 is None:
                if attempt == 1:
                    raise RuntimeError(f"quantile selection failed for {c} at {q}")
                retry.append((c, q, n, None, None))
                continue
            result[c][q] = interpolate(v0, v1, pos - r0)
        pending = retry
    return result


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = ACCURACY
) -> dict[str, dict]:
    """Quantiles interpolated like the exact ones, between ranks within ``n/accuracy`` of the
    wanted ones. One pass counts, one sketches. Returns the same shape as ``exact_quantiles``."""
    counts = df.agg(*[F.count(F.col(c).cast("double")).alias(f"n{j}") for j, c in enumerate(columns)]).collect()[0]
    aggs, places = [F.lit(0)], {}
    for j, c in enumerate(columns):
        n = counts[j]
        places[c] = [q * (n - 1) for q in probs]
        if n:
            # the middle of a rank's share of the rows names that rank whatever the rounding
            ranks = [(min(math.floor(at) + k, n - 1) + 0.5) / n for at in places[c] for k in (0, 1)]
            aggs.append(F.percentile_approx(F.col(c).cast("double"), ranks, accuracy).alias(f"a{j}"))
    row = df.agg(*aggs).collect()[0].asDict()
    out: dict[str, dict] = {}
    for j, c in enumerate(columns):
        out[c] = {"n": counts[j]}
        for i, (q, at) in enumerate(zip(probs, places[c])):
            near = row.get(f"a{j}")
            out[c][q] = interpolate(near[2 * i], near[2 * i + 1], at - math.floor(at)) if near else None
    return out


def iqr_fences(quartiles: dict, k: float = 1.5) -> dict:
    """Add ``lower``/``upper`` = Q1 - k IQR, Q3 + k IQR to a column's quantile dict."""
    q1, q3 = quartiles.get(0.25), quartiles.get(0.75)
    if q1 is None or q3 is None:
        return {**quartiles, "lower": None, "upper": None}
    iqr = q3 - q1
    return {**quartiles, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
