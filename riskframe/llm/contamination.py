"""Benchmark passages in training texts: word windows held in a broadcast hash table.

Every run of 13 words of a benchmark item is hashed into one table that each
executor holds. Training texts are cut into the same windows, looked up, and a
hit counts only if its words are equal one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.groups import beside_texts
from riskframe.session import new_output_dir

WINDOW = 13
#: Benchmark windows that one broadcast table may hold; larger benchmarks are scanned for in several passes.
TABLE_ROWS = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of a text column: digits, letters and all beyond ASCII, with A-Z lower-cased. Null: none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _windows(hashes: Column, width: int) -> Column:
    """Hash of each run of ``width`` words, in order.

    The size comes from ``hashes`` itself: a column that is used more than once
    is computed once per row, one that only the lambda uses once per window.
    """
    size = F.size(hashes)
    starts = F.sequence(F.lit(1), size - F.lit(width - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(width))))
    return F.when(size >= width, runs).otherwise(F.array().cast("array<bigint>"))


def _tokens(table: DataFrame, key: str) -> DataFrame:
    return (
        table.select(F.col(key).alias("key"), words("text").alias("words"))
        .withColumn("size", F.size("words"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, width, hash, run): every run of ``window`` words, or all words of a shorter item."""
    items = _tokens(benchmark, "item_id").where("size > 0").withColumn("width", F.least("size", F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1))
    return (
        items.select("key", "width", "words", "hashes", starts.alias("start"))
        .select(
            F.col("key").alias("item_id"),
            "width",
            F.xxhash64(F.slice("hashes", F.col("start"), F.col("width"))).alias("hash"),
            F.slice("words", F.col("start"), F.col("width")).alias("run"),
        )
        .distinct()
    )


def find_candidates(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """(key, start, end, item_id, run) wherever a text's window has the hash of a benchmark window.

    Only keys and hashes leave the texts; words count from 1.
    """
    widths = {r["width"]: r["count"] for r in runs.groupBy("width").count().collect()}
    texts = _tokens(documents, "doc_id")
    found = []
    for width, count in sorted(widths.items()):
        parts = -(-count // TABLE_ROWS)
        cut = texts.select("key", F.posexplode(_windows(F.col("hashes"), width)))
        for part in range(parts):
            table = runs.where(F.col("width") == width)
            if parts > 1:
                table = table.where(F.pmod("hash", F.lit(parts)) == part)
            hits = cut.join(F.broadcast(table), F.col("col") == F.col("hash"))
            found.append(hits.select("key", (F.col("pos") + 1).alias("start"), (F.col("pos") + width).alias("end"), "item_id", "run"))
    if not found:
        nothing = "start int, end int, item_id string, run array<string>"
        return documents.sparkSession.createDataFrame([], f"key {documents.schema['doc_id'].dataType.simpleString()}, {nothing}")
    return reduce(DataFrame.unionByName, found)


def _looked_up(documents: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, text, candidates) that may hold a benchmark window, and the rows (doc_id, text) that hold none.

    Only texts of the first kind, which are few, are moved to meet their candidates.
    """
    path = new_output_dir(documents.sparkSession, "benchmark-candidates")
    find_candidates(documents, benchmark_windows(benchmark, window)).distinct().write.parquet(path)
    candidates = documents.sparkSession.read.parquet(path)
    rows, keys = documents.select("doc_id", "text"), beside_texts(candidates.select("key").distinct(), TABLE_ROWS)
    own = F.col("doc_id").eqNullSafe(F.col("key"))
    per_text = candidates.groupBy("key").agg(
        F.collect_list(F.struct("start", "end", F.col("item_id").cast("string").alias("item_id"), "run")).alias("candidates")
    )
    return rows.join(keys, own, "left_semi").join(per_text, own).drop("key"), rows.join(keys, own, "left_anti")


def measure_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how much of its whole text occurs in the benchmark.

    doc_id, n_words, n_hit (words inside any occurrence of a window), n_items
    (items with occurring windows), items_sha256 (of their ids, sorted as text)
    and contaminated (hits make up a twentieth of the words or more). A null or
    wordless text has zeros and is clean. Candidates are checked word by word
    against the row's own text, so rows may share a doc_id. Other columns are
    ignored.
    """
    found, others = _looked_up(documents, benchmark, window)
    return _measured(found.unionByName(others, allowMissingColumns=True)).drop("text")


def _measured(words_in: DataFrame) -> DataFrame:
    """The measures of each row (doc_id, text, candidates), beside its text."""
    same = F.filter("candidates", lambda c: F.slice("words", c["start"], c["end"] - c["start"] + 1) == c["run"])
    hits = words_in.select("doc_id", "text", "candidates", words("text").alias("words")).select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), same.alias("hits")
    )
    covered = F.aggregate(
        F.array_sort(F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end")))),
        F.struct(F.lit(0).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda a, s: F.struct(
            F.greatest(a["last"], s["end"]).alias("last"),
            (a["total"] + F.greatest(s["end"] - F.greatest(a["last"], s["start"] - 1), F.lit(0))).alias("total"),
        ),
    )["total"]
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return hits.select(
        "doc_id",
        "text",
        "n_words",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"),
    ).select(
        "doc_id",
        "text",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that ``measure_contamination`` calls clean, all columns kept.

    Each row is judged by its own text, whether its doc_id is missing, repeated or not.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found, _ = _looked_up(texts, benchmark, window)
    path = new_output_dir(documents.sparkSession, "contaminated-texts")
    _measured(found).where("contaminated").select(F.sha2("text", 256).alias("own_text")).distinct().write.parquet(path)
    marked = beside_texts(documents.sparkSession.read.parquet(path), TABLE_ROWS)
    return documents.join(marked, F.sha2(documents["text"], 256) == marked["own_text"], "left_anti")
