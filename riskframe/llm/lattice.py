"""Near-duplicate embeddings by lattice hashing.

Vectors are projected to eight dimensions in several random ways and each
projection is rounded to the nearest point of the E8 lattice. Vectors that
share a lattice point, or have it as their next neighbour, are compared by
their true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.groups import connected_components, runs, smallest_reachable
from riskframe.llm.textcodes import mix
from riskframe.session import new_output_dir

DIMS = 8
#: Copies of a vector whose result one task looks up; more of them are dealt over several.
COPIES = 10_000
#: Vectors of one cell that a task compares at once; fuller cells are cut into blocks and the blocks paired.
BLOCK = 1000


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: integers with an even sum, or halves with one."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        off = y[odd] - near[odd]
        worst = np.abs(off).argmax(axis=1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(vectors: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """Two cells per vector and table: that of its lattice point and the one beyond its nearest wall."""
    rng = np.random.default_rng(seed)
    found = np.empty((len(vectors), 2 * tables), np.int64)
    odd = rng.integers(0, 2**62, DIMS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for t in range(tables):
        axes, _ = np.linalg.qr(rng.normal(size=(max(vectors.shape[1], DIMS), DIMS)))
        x = vectors @ axes[: vectors.shape[1]] * scale * np.sqrt(vectors.shape[1] / DIMS) + rng.uniform(0, 1, DIMS)
        own = nearest_e8(x)
        away = x - own
        length = np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        for k, point in enumerate((own, nearest_e8(own + away * (length + 0.5) / length))):
            name = ((2 * point).astype(np.int64).astype(np.uint64) * odd).sum(axis=1, dtype=np.uint64)
            found[:, 2 * t + k] = mix(name + odd[:1] * np.uint64(t + 1)).astype(np.int64)
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell that two vectors have in common, by rows of their cell lists."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for t in range(0, a.shape[1], 2):
        for k in (t, t + 1):
            shared = (a[:, k] == b[:, t]) | (a[:, k] == b[:, t + 1])
            first = np.where(shared, np.minimum(first, a[:, k]), first)
    return first


def _links(block: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, number of links, smallest id reachable) within one block of a cell.

    A pair that shares several cells is counted in the smallest of them only,
    and once for each copy of the other vector.
    """
    copies = block.column("copies").to_numpy()
    ids, side = block.column("vec_id").to_numpy(), block.column("side").to_numpy()
    low, high, cell = (block.column(c)[0].as_py() for c in ("low", "high", "cell"))
    first, second = np.flatnonzero(side == low), np.flatnonzero(side == high)
    if len(first) * len(second) < 2:
        return ids[:0], ids[:0], ids[:0]
    unit, own = _unit(_matrix(block.column("embedding"))), _matrix(block.column("cells"))
    i, j = np.nonzero(unit[first] @ unit[second].T >= least)
    i, j = first[i], second[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    counted = np.concatenate([_first_shared(own[i[s : s + 50_000]], own[j[s : s + 50_000]]) == cell for s in range(0, len(i), 50_000)] or [i > j])
    i_, j_ = i[counted], j[counted]
    count = (np.bincount(i_, copies[j_], len(ids)) + np.bincount(j_, copies[i_], len(ids))).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    reach = ids[order][smallest_reachable(len(ids), place[i], place[j])][place]
    linked = (count > 0) | (reach != ids)
    return ids[linked], count[linked], reach[linked]


def equal_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, first, copies) of each vector that others equal; ``first`` is the smallest id among them.

    ``vectors`` has vec_id and name, which equal vectors share.
    """
    repeated = vectors.groupBy("name").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    path = new_output_dir(vectors.sparkSession, "equal-vectors")
    vectors.join(repeated, "name").select("vec_id", "first", "copies").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def link_embeddings(
    embeddings: DataFrame, least: float = 0.93, tables: int = 8, scale: float = 2.65, seed: int = 5
) -> DataFrame:
    """One row per row of ``embeddings`` (vec_id, embedding, label).

    vec_id, n_links (other vectors of the same label with a cosine of ``least``
    or more), component_id (smallest vec_id that links reach) and kept (whether
    that is the vector itself). Vectors with a null label, a null, a non-finite
    or no component, and zero vectors link with nothing; so do vectors of
    different lengths. Found links are exact; more ``tables`` find more of
    them. Equal vectors are told by a 128-bit hash and compared with others
    once, whatever their number. A vec_id is expected once; other columns are
    ignored.
    """
    spark = embeddings.sparkSession
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            found = np.empty((batch.num_rows, 2 * tables), np.int64)
            values = batch.column("embedding").flatten().to_numpy()
            ends = np.cumsum(lengths)
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                found[rows] = cells(_unit(values[(ends[rows] - n)[:, None] + np.arange(n)]), tables, scale, seed + int(n))
            group = mix(batch.column("group").to_numpy().astype(np.uint64))[:, None]
            found = mix(found.astype(np.uint64) ^ group).astype(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), 2 * tables).cast(pa.list_(pa.int64()))
            kept = [batch.column(c) for c in ("vec_id", "copies", "embedding")]
            yield pa.RecordBatch.from_arrays([*kept, lists], ["vec_id", "copies", "embedding", "cells"])

    value = embeddings.schema["embedding"].dataType.simpleString()
    path = new_output_dir(spark, "lattice-cells")
    group = F.xxhash64("label", F.size("embedding"))
    vectors = embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", group.alias("group"))
    name = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b"))
    equal = equal_vectors(vectors.select("vec_id", name.alias("name")))
    vectors.join(equal, "vec_id", "left").where(F.col("first").isNull() | (F.col("first") == F.col("vec_id"))).select(
        "vec_id", F.coalesce("copies", F.lit(1).cast("long")).alias("copies"), "embedding", "group"
    ).mapInArrow(place, f"vec_id long, copies long, embedding {value}, cells array<bigint>").write.parquet(path)
    placed = spark.read.parquet(path)

    entries = placed.select("vec_id", F.explode(F.array_distinct("cells")).alias("cell"))
    full = entries.groupBy("cell").count().where("count > 1").select("cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = (
        entries.join(full, "cell")
        .withColumn("side", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("vec_id", "cell", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .join(placed, "vec_id")
        .withColumn("block", F.xxhash64("cell", "low", "high"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in _links(block, least)], ["a", "n", "b"])

    found = new_output_dir(spark, "lattice-links")
    blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, n long, b long").write.parquet(found)
    links = spark.read.parquet(found)
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    linked = counts.join(groups, "vec_id", "full")

    shares = F.ceil(F.col("copies") / COPIES)
    answers = (
        equal.where("vec_id = first")
        .join(linked, "vec_id", "left")
        .select(
            "first",
            F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("copy_n"),
            F.coalesce("component", "first").alias("copy_component"),
        )
    )
    copied = equal.withColumn("share", F.pmod(F.xxhash64("vec_id"), shares)).join(answers, ["first", "share"])
    return (
        embeddings.select("vec_id")
        .join(linked, "vec_id", "left")
        .join(copied.select("vec_id", "copy_n", "copy_component"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("copy_n", "n", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("copy_component", "component", F.col("vec_id").cast("long")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
