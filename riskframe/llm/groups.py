"""Groups of links as connected components, and sorted groups streamed through a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import new_output_dir

#: Rows of a few numbers each that every executor may hold beside the texts it reads.
BROADCAST_ROWS = 2_000_000


def beside_texts(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``keys``, sent to every executor if there are at most ``most``, so that a join with texts moves no text."""
    return F.broadcast(keys) if keys.count() <= most else keys


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key``, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest that the links (a, b) reach, itself included."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    while (label[label] != label).any():
        label = label[label]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them. Links only move, so a round never holds more than the
    first did, and after a few rounds every component is a star. Rounds are
    written to shared storage, which keeps plans short and survives lost
    executors.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_output_dir(spark, "components")
        edges.where("a > b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b")), F.sum(F.hash("b", "a", "b"))).first())

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """Join each node's neighbours (all and then only the larger, or the smaller) to their minimum."""
        seen = edges.select("a", "b")
        if larger:
            seen = seen.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        moved = seen.join(least, seen["a"] == least["node"])
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        both = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return both.unionByName(moved.select("a", F.col("m").alias("b")))

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, mark = stored(ordered)
    while mark[0]:
        edges, new = stored(hang(hang(edges, larger=True).where("a > b").distinct(), larger=False))
        if new == mark:
            break
        mark = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
