"""Mix sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order, again and again up to
``MOST`` times. Each copy gets a virtual time: the source's words up to it,
divided by the source's target. All queues are served in the order of virtual
time until the budget is spent, so every source has come equally far towards
its target whenever the mix is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.numbering import ROW, numbered
from riskframe.session import new_output_dir

MOST = 3
ROWS_PER_BIN = 200_000
_BROADCAST_ROWS = 100_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, source_size, n, target) per source.

    Sources in code-point order, null last, weigh 1, 2 .. ``cycle`` and again
    from 1. Their shares add up to the size of all; a target above ``MOST``
    times its source stops there and the rest is shared by weight once more.
    In closed form: sources fill up in the order of size per weight, and the
    first level that the next source can bear is the level of all others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", F.pmod(place - 1, F.lit(cycle)) + 1)
    ratio = F.col("source_size") * MOST / F.col("weight")
    before = Window.orderBy("ratio", "weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(F.col("source_size") * MOST).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("ratio", ratio).withColumn("level", left / weight_left)
    borne = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everyone)["level"]
    target = F.least(F.col("weight") * borne, (F.col("source_size") * MOST).cast("double"))
    return levels.select("source", "source_size", "n", target.alias("target"))


def _queued(documents: DataFrame, seed: int, *carried: str) -> DataFrame:
    """Each document with its source's size and target, and the source's words up to its middle.

    A source of n documents is summed in about sqrt(n) bins of as many
    documents, so neither a bin nor the list of bins is large.
    """
    spark = documents.sparkSession
    path = new_output_dir(spark, "document-sizes")
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(_WORD)), F.lit(0)).cast("long")
    # documents without an id are shuffled by their texts
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    documents.select("doc_id", "source", size.alias("size"), unnamed, *carried).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes)
    shuffled = F.pmod(F.xxhash64("doc_id", "unnamed", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    few = targets.count() <= _BROADCAST_ROWS
    keyed = targets.withColumnRenamed("source", "of").withColumn("bins", F.ceil(F.sqrt("n")))
    docs = (
        sizes.join(F.broadcast(keyed) if few else keyed, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("turn", shuffled)
        .withColumn("bin", F.floor(F.col("turn") * F.col("bins")))
    )
    upto = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.groupBy("of", "bin")
        .agg(F.sum("size").alias("in_bin"))
        .select(F.col("of").alias("bin_of"), F.col("bin").alias("bin_no"), F.coalesce(F.sum("in_bin").over(upto), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("of", "bin").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.sum("size").over(within) - F.col("size") / 2
    return docs.join(
        offsets, F.col("of").eqNullSafe(F.col("bin_of")) & (F.col("bin") == F.col("bin_no"))
    ).select("doc_id", "source", "size", "source_size", "target", middle.alias("middle"), *carried)


def _virtual_time(turn: int) -> Column:
    return (F.col("middle") + F.lit(turn) * F.col("source_size")) / F.col("target")


def mix_sources(documents: DataFrame, seed: int = 7) -> DataFrame:
    """One row per document: how many of its words the mix takes.

    doc_id, size (words), source_size, target (of its source), taken (words
    taken, repeats counted: a whole multiple of the size, ``MOST`` at most),
    virtual_time (of its first copy). The budget is the size of all documents.
    A source ends within about half a document of its target. A null text has
    size 0 and a null source is a source; equal rows queue separately; other
    columns are ignored; the same rows give the same mix.
    """
    return _mix(documents, seed)


def _mix(documents: DataFrame, seed: int, *carried: str) -> DataFrame:
    """The same with the columns ``carried`` of each document."""
    spark = documents.sparkSession
    path = new_output_dir(spark, "source-queues")
    _queued(documents, seed, *carried).write.parquet(path)
    queued = spark.read.parquet(path)
    copies = queued.where("size > 0").select(
        "doc_id", "size", F.explode(F.array(*[_virtual_time(t) for t in range(MOST)])).alias("time")
    )
    end = _budget_end(copies, queued.agg(F.sum("size"), F.count(F.lit(1))).first())
    repeats = sum((F.when(_virtual_time(t) <= end, 1).otherwise(0) for t in range(MOST)), F.lit(0))
    return queued.select(
        "doc_id",
        "size",
        "source_size",
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("size") > 0, F.col("size") * repeats).otherwise(0).cast("long").alias("taken"),
        _virtual_time(0).alias("virtual_time"),
        *carried,
    )


def _budget_end(copies: DataFrame, total: tuple[int | None, int]) -> float:
    """The virtual time at which all queues together have served the budget.

    Range sort in two steps: words per bin of virtual time show the bin in
    which the budget runs out, and only that bin is sorted. Fair queues serve
    words evenly in virtual time, so the bins are even too.
    """
    budget, rows = total
    if not budget:
        return 0.0
    bins = max(1000, MOST * rows // ROWS_PER_BIN)
    binned = copies.withColumn("bin", F.floor(F.least("time", F.lit(4.0)) * bins))
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    counted = binned.groupBy("bin").agg(F.sum("size").alias("words")).withColumn("served", F.sum("words").over(upto))
    last = counted.where(F.col("served") >= budget).orderBy("bin").first()
    left = budget - (last["served"] - last["words"])
    order = Window.orderBy("time", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    served = binned.where(F.col("bin") == last["bin"]).withColumn("served", F.sum("size").over(order))
    return served.where(F.col("served") - F.col("size") / 2 <= left).agg(F.max("time")).first()[0] or last["bin"] / bins


def mixed_documents(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: every taken copy of a document as a row, in the order of the queues.

    Adds ``copy`` (0 for the first) and ``virtual_time`` to the columns of
    ``documents``; rows are sorted by the latter across all partitions.
    """
    rows = numbered(documents.drop("copy", "virtual_time"))
    plan = _mix(rows, seed, ROW).where("taken > 0")
    turns = F.explode(F.sequence(F.lit(0), (F.col("taken") / F.col("size")).cast("int") - 1))
    time = F.col("virtual_time") + F.col("copy") * F.col("source_size") / F.col("target")
    taken = plan.select(ROW, "virtual_time", "source_size", "target", turns.alias("copy")).select(
        ROW, "copy", time.alias("virtual_time")
    )
    return rows.join(taken, ROW).drop(ROW).orderBy("virtual_time")
