"""Observed loan outcomes with the borrower's features at approval, and the weight of evidence of each feature.

A loan needs aggregates over its borrower's transactions before the approval.
Pairing loans with single transactions would square for a borrower with many of
both. So each borrower's transactions and loans are put in order of time once,
and a loan reads the running totals at its place.

A borrower with more transactions than one task should order is summed up per
span of time instead, at a few span lengths. A loan takes the long spans that end
before its approval, then the shorter ones inside the span that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeutil import elapsed_days
from ..sources.transactions import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, TIME, TXN_ID
from .drift import decile_edges, feature_bins

# Span lengths as powers of two, in microseconds: 13 days, 72 minutes, 17 seconds, one instant.
SPANS = [40, 32, 24, 0]
#: About as many transactions of one customer are put in order by one task; busier customers are summed up per span.
BUSY = 500_000
#: Rows that a task puts in order at a time. Three orders are held at once, so a larger share of the table would spill to disk.
ROWS_PER_TASK = 100_000


def _spans(time: Column) -> Column:
    """For each span length the span holding ``time``, and the next longer one around it."""
    at = F.unix_micros(time)
    return F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("level"),
            (F.shiftright(at, SPANS[i - 1]) if i else F.lit(0).cast("bigint")).alias("around"),
            F.shiftright(at, length).alias("span"),
        )
        for i, length in enumerate(SPANS)
    ]))


def _before(loans: DataFrame, sums: DataFrame) -> DataFrame:
    """Each loan with the sums of the spans that together cover all time before its approval."""
    wanted = loans.select("loan_id", CUSTOMER, _spans(F.col("approved_at")).alias("s")).select(
        "loan_id", CUSTOMER, "s.level", "s.around", F.col("s.span").alias("end")
    )
    return wanted.join(sums, [CUSTOMER, "level", "around"]).filter(F.col("span") < F.col("end"))


def known_loans(outcomes: DataFrame) -> DataFrame:
    """loan_id, CustomerId, approved_at, defaulted of each loan whose borrower, approval and outcome are known."""
    return (
        outcomes.select("loan_id", F.col("customer_id").alias(CUSTOMER), "approved_at", F.col("defaulted").cast("int").alias("defaulted"))
        .dropna()
        .dropDuplicates(["loan_id"])
    )


def _busy_and_all(txn: DataFrame, rows: int) -> tuple[list[str], int]:
    found, count = txn.agg(F.expr(f"approx_top_k({CUSTOMER}, 1000, 10000)"), F.count(F.lit(1))).first()
    return [x["item"] for x in found or [] if x["item"] is not None and x["count"] > rows], count


def busy_customers(txn: DataFrame, rows: int = BUSY) -> list[str]:
    """Customers with more than about ``rows`` transactions; a sketch finds them in one pass, without a shuffle."""
    return _busy_and_all(txn, rows)[0]


def _running_totals(txn: DataFrame, loans: DataFrame, tasks: int) -> DataFrame:
    """Each loan with the totals of its borrower's earlier transactions, read off in order of time."""
    events = txn.select(CUSTOMER, F.col(TIME).alias("approved_at"), TIME, AMOUNT, F.col(TXN_ID).isNotNull().alias("has_id"), CATEGORY, CHANNEL)
    events = events.unionByName(loans, allowMissingColumns=True).repartition(tasks, CUSTOMER)
    # a loan comes before the transactions of the same instant, which it must not count
    order = ["approved_at", F.col("loan_id").isNull()]
    until_now = lambda *keys: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a value's count only grows, so the highest count so far belongs to the most frequent value, the smallest one on a tie
    for c in (CATEGORY, CHANNEL):
        n = F.count(c).over(until_now(CUSTOMER, c))
        events = events.withColumn(c, F.when(F.col(c).isNotNull(), F.struct((-n).alias("n"), F.col(c).alias("value"))))
    a = F.col(AMOUNT)
    totals = {
        "n": F.count(a), "avg": F.avg(a), "std": F.stddev_samp(a), "total": F.sum(a), "spent": F.sum(F.when(a > 0, a)),
        "refunded": F.sum(F.when(a < 0, -a)), "ids": F.count_if("has_id"), "first_time": F.min(TIME), "last_time": F.max(TIME),
        "category": F.min(CATEGORY), "channel": F.min(CHANNEL),
    }
    known = events.select(*loans.columns, *[total.over(until_now(CUSTOMER)).alias(name) for name, total in totals.items()])
    return known.filter(F.col("loan_id").isNotNull()).withColumns({CATEGORY: F.col("category.value"), CHANNEL: F.col("channel.value")})


def _span_totals(txn: DataFrame, loans: DataFrame) -> DataFrame:
    """The same as ``_running_totals``, from sums per span of time."""
    spans = txn.select(
        CUSTOMER, AMOUNT, TIME, TXN_ID, CATEGORY, CHANNEL, _spans(F.col(TIME)).alias("s")
    ).select("*", "s.*")
    keys, a = [CUSTOMER, "level", "around", "span"], F.col(AMOUNT)
    sums = spans.groupBy(*keys).agg(
        F.count(a).alias("n"),
        F.avg(a).alias("mean"),
        (F.var_pop(a) * F.count(a)).alias("squares"),
        F.sum(a).alias("total"),
        F.sum(F.when(a > 0, a)).alias("spent"),
        F.sum(F.when(a < 0, -a)).alias("refunded"),
        F.count(TXN_ID).alias("ids"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )
    parts = F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "squares")))
    numbers = _before(loans, sums).groupBy("loan_id").agg(
        parts.alias("parts"),
        *[F.sum(c).alias(c) for c in ("n", "total", "spent", "refunded", "ids")],
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    values = spans.select(*keys, F.explode(F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in (CATEGORY, CHANNEL)]
    )).alias("v")).select(*keys, "v.*").filter(F.col("value").isNotNull())
    counted = _before(loans, values.groupBy(*keys, "name", "value").agg(F.count(F.lit(1)).alias("n")))
    # the most frequent value, the smallest one on a tie
    common = counted.groupBy("loan_id", "name", "value").agg(F.sum("n").alias("n")).groupBy("loan_id").agg(
        *[F.min(F.when(F.col("name") == c, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(c) for c in (CATEGORY, CHANNEL)]
    )
    squares = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["squares"] + p["n"] * F.pow(p["mean"] - F.col("avg"), F.lit(2)))
    numbers = numbers.withColumn("avg", F.when(F.col("n") > 0, F.col("total") / F.col("n")))
    numbers = numbers.withColumn("std", F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1)))).drop("parts")
    return loans.join(numbers, "loan_id", "left").join(common, "loan_id", "left")


def loan_training_set(txn: DataFrame, outcomes: DataFrame, busy: int = BUSY) -> DataFrame:
    """One row per known loan: the borrower's features just before approval, and ``defaulted``.

    Features are those of the customer feature table, uncapped. A borrower
    without earlier transactions has null AvgAmount, TransactionSpan and
    Recency, 'unknown' categories, and 0 elsewhere. Customers with more than
    about ``busy`` transactions are spread over several tasks.
    """
    loans = known_loans(outcomes)
    txn = txn.filter(F.col(CUSTOMER).isNotNull() & F.col(TIME).isNotNull())
    names, count = _busy_and_all(txn, busy)
    often = F.col(CUSTOMER).isin(names)
    kept = ["loan_id", CUSTOMER, "approved_at", "defaulted", "n", "avg", "std", "total", "spent", "refunded", "ids",
            "first_time", "last_time", CATEGORY, CHANNEL]
    known = _running_totals(txn.filter(~often), loans.filter(~often), count // ROWS_PER_TASK + 1).select(*kept)
    if names:
        known = known.unionByName(_span_totals(txn.filter(often), loans.filter(often)).select(*kept))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return known.select(
        "loan_id",
        CUSTOMER,
        F.coalesce("total", F.lit(0.0)).alias("TotalAmount"),
        F.col("avg").alias("AvgAmount"),
        F.coalesce("std", F.lit(0.0)).alias("StdAmount"),
        zero("n").alias("TransactionCount"),
        *[F.coalesce(c, F.lit("unknown")).alias(c) for c in (CATEGORY, CHANNEL)],
        elapsed_days(F.col("first_time"), F.col("last_time")).alias("TransactionSpan"),
        elapsed_days(F.col("last_time"), F.col("approved_at")).alias("Recency"),
        zero("ids").alias("Frequency"),
        F.coalesce("spent", "refunded", F.lit(0.0)).alias("Monetary"),
        "defaulted",
    )


def weight_of_evidence(training: DataFrame) -> DataFrame:
    """Per predictor and bin of a loan training set: loans, defaults, weight of evidence, information value.

    Numbers are binned by decile, categories by value. A positive weight means
    that the bin's loans are repaid more often than others. Both measures are
    null unless there are repaid and defaulted loans.
    """
    bins = feature_bins(training, decile_edges(training), ["defaulted"]).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("defaulted").cast("bigint").alias("defaults")
    )
    all_loans = training.agg(F.count_if(F.col("defaulted") == 0).alias("r"), F.count_if(F.col("defaulted") == 1).alias("d")).first()
    if not (all_loans["r"] and all_loans["d"]):
        none = F.lit(None).cast("double")
        return bins.withColumns({"woe": none, "information_value": none})
    repaid, r, d = F.col("loans") - F.col("defaults"), F.lit(all_loans["r"]), F.lit(all_loans["d"])
    woe = F.log(((repaid + 0.5) / r) / ((F.col("defaults") + 0.5) / d))
    value = F.sum((repaid / r - F.col("defaults") / d) * F.col("woe")).over(Window.partitionBy("feature"))
    return bins.withColumn("woe", woe).withColumn("information_value", value)


# Reference SQL (DuckDB) over ``txn_raw`` and ``loan_outcomes``.
_LOAN_MODE = """
(SELECT loan_id, v FROM (
   SELECT loan_id, v, row_number() OVER (PARTITION BY loan_id ORDER BY c DESC, v) AS r
   FROM (SELECT loan_id, {col} AS v, count(*) AS c FROM x WHERE {col} IS NOT NULL GROUP BY 1, 2))
 WHERE r = 1)
"""

LOAN_TRAINING_SET_SQL = f"""
WITH l AS (SELECT DISTINCT loan_id, customer_id, approved_at, defaulted FROM loan_outcomes
           WHERE customer_id IS NOT NULL AND approved_at IS NOT NULL AND defaulted IS NOT NULL),
x AS (SELECT loan_id, transaction_id, transaction_start_time AS t, product_category, channel_id,
             CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a
      FROM l JOIN txn_raw r ON r.customer_id = l.customer_id AND r.transaction_start_time < l.approved_at),
s AS (SELECT loan_id, sum(a) AS total, avg(a) AS mean, stddev_samp(a) AS std, count(a) AS n, min(t) AS t0, max(t) AS t1,
             count(transaction_id) AS ids,
             coalesce(sum(CASE WHEN a > 0 THEN a END), sum(CASE WHEN a < 0 THEN -a END)) AS gross
      FROM x GROUP BY loan_id)
SELECT l.loan_id, l.customer_id AS CustomerId, coalesce(total, 0.0) AS TotalAmount, mean AS AvgAmount,
       coalesce(std, 0.0) AS StdAmount, coalesce(n, 0) AS TransactionCount,
       coalesce(p.v, 'unknown') AS ProductCategory, coalesce(c.v, 'unknown') AS ChannelId,
       CAST(floor((epoch_us(t1) - epoch_us(t0)) / 86400000000.0) AS BIGINT) AS TransactionSpan,
       CAST(floor((epoch_us(approved_at) - epoch_us(t1)) / 86400000000.0) AS BIGINT) AS Recency,
       coalesce(ids, 0) AS Frequency, coalesce(gross, 0.0) AS Monetary, CAST(defaulted AS INTEGER) AS defaulted
FROM l LEFT JOIN s USING (loan_id)
LEFT JOIN {_LOAN_MODE.format(col='product_category')} p USING (loan_id)
LEFT JOIN {_LOAN_MODE.format(col='channel_id')} c USING (loan_id)
"""
