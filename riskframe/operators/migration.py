"""How customers move between the proxy risk labels from one date to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..session import materialize
from ..sources.transactions import AMOUNT, CUSTOMER, TIME
from .labels import flag_at_or_below
from .rfm import gross_monetary

MONTHS = [f"2025-{month:02}-01T00:00:00Z" for month in range(2, 8)]
#: The label of a customer without transactions so far.
NONE = "none"


def risk_label_migration(txn: DataFrame, dates: Sequence[str] = MONTHS, risk_percentile: float = 0.25) -> DataFrame:
    """from_date, to_date, from_label, to_label, customers and share for each pair of successive ``dates``.

    A customer is '1' at a date when their gross spend so far is at or below
    that date's own ``risk_percentile`` of all customers', else '0'. ``share``
    is the part of the customers with the same earlier label. One grouping by
    customer serves all dates; transactions without a time don't count.
    """
    times = [F.lit(date).cast("timestamp") for date in dates]
    seen = [F.col(TIME) <= time for time in times]
    spent = [F.when(F.count_if(s) > 0, gross_monetary(F.when(s, F.col(AMOUNT)))).alias(f"m{i}") for i, s in enumerate(seen)]
    customers = materialize(txn.where(F.col(CUSTOMER).isNotNull() & (F.col(TIME) <= F.greatest(*times, times[0]))).groupBy(CUSTOMER).agg(*spent))
    names = [f"m{i}" for i in range(len(times))]
    limits = exact_quantiles(customers, names, [risk_percentile])
    label = [F.when(F.col(m).isNull(), NONE).otherwise(flag_at_or_below(m, limits[m][risk_percentile]).cast("string")) for m in names]
    steps = [
        F.struct(times[i].alias("from_date"), times[i + 1].alias("to_date"), label[i].alias("from_label"), label[i + 1].alias("to_label"))
        for i in range(len(times) - 1)
    ]
    moved = customers.select(F.explode(F.array(*steps)).alias("step")).select("step.*").where(F.col("to_label") != NONE)
    counts = moved.groupBy("from_date", "to_date", "from_label", "to_label").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("from_date", "from_label")))


# Reference SQL (DuckDB) over ``txn_raw``.
RISK_LABEL_MIGRATION_SQL = f"""
WITH d AS (SELECT unnest([{", ".join(f"TIMESTAMPTZ '{m}'" for m in MONTHS)}]) AS d),
m AS (SELECT d, customer_id AS c, coalesce(sum(CASE WHEN a > 0 THEN a END), sum(CASE WHEN a < 0 THEN -a END), 0.0) AS m
      FROM (SELECT customer_id, transaction_start_time AS t, CASE WHEN NOT isnan(amount) THEN amount END AS a FROM txn_raw) x
      JOIN d ON t <= d WHERE customer_id IS NOT NULL GROUP BY ALL),
l AS (SELECT d, c, CASE WHEN m <= quantile_cont(m, 0.25) OVER (PARTITION BY d) THEN '1' ELSE '0' END AS label FROM m),
p AS (SELECT d AS f, lead(d) OVER (ORDER BY d) AS t FROM d),
s AS (SELECT p.f AS from_date, p.t AS to_date, coalesce(b.label, 'none') AS from_label, a.label AS to_label, count(*) AS customers
      FROM p JOIN l a ON a.d = p.t LEFT JOIN l b ON b.d = p.f AND b.c = a.c GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_date, from_label) AS share FROM s
"""
