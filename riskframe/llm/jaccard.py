"""Exact groups of texts by the Jaccard distance of their word shingles, as a metric-space join.

Unrelated texts all lie at distance 1 from each other, so a text alone cannot
divide a corpus. The first regions therefore come from the universe of
shingles: it is cut into so many slices that two linked texts must agree on a
whole one. Texts that do form a region. A region too large for a task is cut
again by other slices, on which linked texts agree too and unrelated ones
hardly ever twice. Inside a region texts serve as pivots: each
text belongs to the Voronoi cell of its nearest pivot, and to every other cell
that the triangle inequality leaves within reach. Cells are joined in the same
way until one is small or connected.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.groups import beside_texts, connected_components, runs
from riskframe.llm.numbering import ROW, numbered
from riskframe.llm.textcodes import mix, pieces, word_hashes
from riskframe.session import new_output_dir

#: Shingles of a region that one task joins; larger regions are joined by pivots across tasks.
REGION = 4_000_000
PIVOTS = 1000
#: Independent cuts of the universe of shingles that a region above this share of a task's size goes through.
CUTS = 4
CUT_ABOVE = 1 / 10
_SMALL = 48
_ODD = np.random.default_rng(17).integers(0, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Sequence[str | None], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(index, sorted distinct 64-bit shingles) of each text with a word; A-Z are lower-cased."""

    def distinct(parts: list[np.ndarray]) -> np.ndarray:
        own = np.concatenate(parts)
        width = min(words, len(own))
        total = np.full(len(own) - width + 1, width, np.uint64)
        for k in range(width):
            total = total + own[k : len(own) - width + 1 + k] * _ODD[k]
        total = np.sort(mix(total))
        return total[np.r_[True, total[1:] != total[:-1]]]

    held: list[np.ndarray] = []
    last = -1
    for codes, starts, owners in pieces(texts):
        upper = (codes >= 65) & (codes <= 90)
        at, hashes = word_hashes(codes + np.uint32(32) * upper)
        first = np.searchsorted(at, starts)
        for owner, part in zip(owners, np.split(hashes, first[1:])):
            if owner != last and held:
                yield last, distinct(held)
                held = []
            last = owner
            if len(part):
                held.append(part)
    if held:
        yield last, distinct(held)


def set_name(shingles: np.ndarray) -> int:
    """One 64-bit name for a set; equal sets share it."""
    return int(mix(mix(shingles + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


@lru_cache(maxsize=None)
def _sizes() -> list[int]:
    """Upper bounds of the size classes, each a fifth larger than the last."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] + max(1, bounds[-1] // 5))
    return bounds


@lru_cache(maxsize=4096)
def _slices(size_class: int, percent: int) -> tuple[np.ndarray, int]:
    """(inner bounds of the slices, spare slices) for pairs whose larger set is in the class.

    Sets that link differ in ``most`` shingles at most, so they disagree on no
    more slices. One slice more would do; the spare ones let a set keep back
    its emptiest slices, on which unrelated texts agree too easily.
    """
    most = (100 - percent) * 2 * _sizes()[size_class] // (100 + percent)
    if not most:
        return np.zeros(0, np.uint64), 0
    spare = 2 + most // 2
    count = most + 1 + spare
    return np.array([(i << 64) // count for i in range(1, count)], np.uint64), spare


def region_keys(shingles: np.ndarray, percent: int, cut: int = 0) -> dict[int, np.ndarray]:
    """Names of the regions of a set, by size class. Two sets that link share one, whatever their content.

    Each ``cut`` orders the universe of shingles differently. A set emits its
    slices for every size class that a partner at least as large may be in. It
    keeps back slices with fewer than ``least`` shingles, the largest number
    that keeps back no more than the spare ones. Linked sets agree on more
    slices than that, so both emit the fullest of these. If a set has more empty
    slices than spare ones, agreement on those alone is possible, and it also
    emits its smallest shingles, one of which a partner shares.
    """
    if cut:
        shingles = np.sort(mix(shingles + np.uint64(cut) * _ODD[43]))
    size = len(shingles)
    upto = np.r_[np.uint64(0), np.cumsum(mix(shingles + np.uint64(7)), dtype=np.uint64)]
    keys = {}
    for size_class in range(bisect_left(_sizes(), size), bisect_left(_sizes(), size * 100 // percent) + 1):
        bounds, spare = _slices(size_class, percent)
        if not len(bounds):
            continue
        cuts = np.r_[0, np.searchsorted(shingles, bounds), size]
        held = np.diff(cuts)
        least = np.partition(held, spare)[spare]
        full = np.flatnonzero(held >= max(1, least))
        content = upto[cuts[full + 1]] - upto[cuts[full]]
        own = mix(content + (full + 1).astype(np.uint64) * _ODD[40] + _ODD[41:42] * np.uint64(size_class))
        if not least:
            smallest = shingles[: size - -(-size * percent // 100) + 1]
            own = np.r_[own, mix(smallest + _ODD[42] * np.uint64(size_class + 1))]
        keys[size_class] = own
    return keys


class Region:
    """Sets joined within one task. ``label`` names each set's component by its first member."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int) -> None:
        flat = np.concatenate(sets)
        values, codes = np.unique(flat, return_inverse=True)
        self.sizes = np.array([len(s) for s in sets])
        self.sets = np.split(codes.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(values), bool)
        self.percent, self.reach = percent, 1 - percent / 100
        self.label = np.arange(len(sets))

    def measure(self, pivot: int, rows: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distances of ``rows`` from the pivot; those that link join its component."""
        self.marks[self.sets[pivot]] = True
        shared = np.add.reduceat(self.marks[flat], starts, dtype=np.int64)
        self.marks[self.sets[pivot]] = False
        union = self.sizes[rows] + self.sizes[pivot] - shared
        linked = np.unique(self.label[rows[100 * shared >= self.percent * union]])
        if len(linked) > 1:
            self.label[np.isin(self.label, linked)] = linked[0]
        return 1 - shared / union

    def join(self, rows: np.ndarray) -> None:
        """Find the components of ``rows`` exactly."""
        flat = np.concatenate([self.sets[r] for r in rows])
        starts = np.r_[0, np.cumsum(self.sizes[rows])[:-1]]
        used: set[int] = set()
        if len(rows) > _SMALL:
            pivot, distances = rows[0], []
            for _ in range(8):
                used.add(int(pivot))
                distances.append(self.measure(pivot, rows, flat, starts))
                if (self.label[rows] == self.label[rows[0]]).all():
                    return
                pivot = rows[np.min(distances, axis=0).argmax()]  # the text farthest from all pivots
            within = np.array(distances) <= np.min(distances, axis=0) + 2 * self.reach + 1e-9
            if within.sum(axis=1).max() <= 0.7 * len(rows):
                for cell in within:
                    self.join(rows[cell])
                return
        # no division left: whatever lies outside the largest component is compared with all
        while True:
            names, counts = np.unique(self.label[rows], return_counts=True)
            outside = [int(r) for r in rows[self.label[rows] != names[counts.argmax()]] if int(r) not in used]
            if not outside:
                return
            used.add(outside[0])
            self.measure(outside[0], rows, flat, starts)


def _sets_of(table: pa.Table) -> list[np.ndarray]:
    column = table.column("shingles").combine_chunks()
    return np.split(column.flatten().to_numpy(), np.cumsum(pa.compute.list_value_length(column).to_numpy())[:-1])


def _within_tasks(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the components of each region; a region's rows meet in one task."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "region"):
            nodes, region = rows.column("node").to_numpy(), Region(_sets_of(rows), percent)
            region.join(np.arange(len(nodes)))
            apart = np.flatnonzero(region.label != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[region.label[apart]])], ["a", "b"])

    return sets.repartition("region").sortWithinPartitions("region").mapInArrow(join, "a long, b long")


def _across_tasks(sets: DataFrame, percent: int, region_size: int) -> DataFrame:
    """The same for regions too large for a task: pivots go to every part of their region.

    Each round compares some texts outside their region's largest component
    with the whole region. When none is left, every pair of texts is either in
    that component or has been compared.
    """
    spark = sets.sparkSession
    state = sets.select("region", "node", F.size("shingles").alias("size"), F.lit(False).alias("tried"), F.col("node").alias("component"))
    parts = sets.groupBy("region").agg(F.ceil(F.sum(F.size("shingles")) / region_size).cast("int").alias("parts"))
    while True:
        sizes = state.groupBy("region", "component").count()
        main = sizes.groupBy("region").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
        order = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
        pivots = (
            state.join(main, "region")
            .where((F.col("component") != F.col("main")) & ~F.col("tried"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("upto", F.sum("size").over(order))
            .where((F.col("place") == 1) | (F.col("place") <= PIVOTS) & (F.col("upto") <= region_size))
            .select("region", "node")
        )
        path = new_output_dir(spark, "pivots")
        pivots.write.parquet(path)
        pivots = spark.read.parquet(path)
        if pivots.isEmpty():
            return state.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        sent = sets.join(pivots, ["region", "node"]).join(parts, "region").select("region", everywhere, "node", "shingles", F.lit(True).alias("pivot"))
        members = sets.join(parts, "region").select(
            "region", F.pmod(F.hash("node"), F.col("parts")).alias("part"), "node", "shingles", F.lit(False).alias("pivot")
        )

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in runs(batches, "place"):
                nodes, pivot = rows.column("node").to_numpy(), rows.column("pivot").to_numpy()
                region, everyone = Region(_sets_of(rows), percent), np.arange(len(nodes))
                flat, starts = np.concatenate(region.sets), np.r_[0, np.cumsum(region.sizes)[:-1]]
                for p in np.flatnonzero(pivot):
                    region.measure(p, everyone, flat, starts)
                apart = np.flatnonzero(region.label != everyone)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[region.label[apart]])], ["a", "b"])

        met = members.unionByName(sent).withColumn("place", F.xxhash64("region", "part"))
        found = new_output_dir(spark, "pivot-links")
        met.repartition("place").sortWithinPartitions("place").mapInArrow(measure, "a long, b long").write.parquet(found)
        # earlier links are held as one link from each text to its component
        stars = state.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(stars.unionByName(spark.read.parquet(found)))
        tried = pivots.withColumn("now", F.lit(True))
        path = new_output_dir(spark, "region-state")
        state.drop("component").join(groups, "node", "left").join(tried, ["region", "node"], "left").select(
            "region", "node", "size", (F.col("tried") | F.coalesce("now", F.lit(False))).alias("tried"), F.coalesce("component", "node").alias("component")
        ).write.parquet(path)
        state = spark.read.parquet(path)


def _regions(texts: DataFrame, words: int, percent: int, cut: int) -> DataFrame:
    """(node, region, size_class) of the sets of ``texts`` (region, size_class, text) that share a slice within their region.

    The first cut joins all size classes of a set. Later ones keep them apart,
    so that regions of short texts no longer hang on those of long ones; a set
    then belongs to a region for each size that a partner may have.
    """

    def members(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(member, node, size class, keys): a member is a set within a region and size class."""
        regions, classes = batch.column("region").to_numpy().astype(np.uint64), batch.column("size_class").to_numpy()
        for i, shingles in shingle_sets(batch.column("text").to_pylist(), words):
            node, keys = set_name(shingles), region_keys(shingles, percent, cut)
            if not cut:
                yield node, node, -1, np.concatenate([*keys.values(), np.zeros(0, np.uint64)])
                continue
            for size_class in keys if classes[i] < 0 else keys.keys() & {int(classes[i])}:
                within = mix(regions[i : i + 1] + np.uint64(size_class) * _ODD[44])
                member = int(mix(within ^ np.array([node], np.int64).astype(np.uint64)).astype(np.int64)[0])
                yield member, node, size_class, keys[size_class] ^ within

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slices of each distinct member; those that meet within a batch send one of them on."""
        for batch in batches:
            own = {member: rest for member, *rest in members(batch)}
            if not own:
                continue
            order = sorted(own)
            nodes = np.repeat(np.array(order, np.int64), [len(own[n][2]) for n in order])
            keys = np.concatenate([own[n][2] for n in order]).astype(np.int64)
            by_key = np.argsort(keys, kind="stable")
            keys, nodes = keys[by_key], nodes[by_key]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
            head = np.repeat(nodes[first], np.diff(np.r_[first, len(keys)]))
            met = np.unique(np.stack([nodes, head], axis=1)[nodes != head], axis=0)
            a = np.r_[nodes[first], met[:, 0]]
            names = [own[n] for n in a.tolist()]
            columns = [np.r_[keys[first], met[:, 0]], a, np.r_[nodes[first], met[:, 1]], np.array([n[0] for n in names], np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([n[1] for n in names], pa.int32())], ["key", "a", "b", "node", "size_class"])

    placed = texts.select("region", "size_class", "text").mapInArrow(place, "key long, a long, b long, node long, size_class int")
    if cut:
        path = new_output_dir(texts.sparkSession, "region-members")
        placed.write.parquet(path)
        placed = texts.sparkSession.read.parquet(path)
    head = F.when(F.col("a") == F.col("b"), F.min("a").over(Window.partitionBy("key"))).otherwise(F.col("b"))
    near = placed.select("key", "a", "b").select("a", head.alias("b")).where("a != b").distinct()
    regions = connected_components(near).withColumnRenamed("component", "region")
    if not cut:
        return regions.withColumn("size_class", F.lit(-1))
    names = placed.select(F.col("a").alias("member"), F.col("node").alias("name"), "size_class").distinct()
    return regions.join(names, F.col("node") == F.col("member")).select(F.col("name").alias("node"), "region", "size_class")


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80, region_size: int = REGION) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; component_id is the smallest doc_id that
    links reach. A text with fewer words is one shingle; a null or wordless
    text has none and links with nothing. Copies are found by their set and
    compared once. The result is exact. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes: list[int | None] = [None] * batch.num_rows
            sizes = [0] * batch.num_rows
            for i, shingles in shingle_sets(batch.column("text").to_pylist(), words):
                nodes[i], sizes[i] = set_name(shingles), len(shingles)
            columns = [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles"])

    path = new_output_dir(spark, "shingle-sets")
    texts.mapInArrow(name, "doc_id long, node long, n_shingles long").write.parquet(path)
    named = spark.read.parquet(path)

    one_each = named.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    everywhere = texts.withColumn("region", F.lit(0).cast("long")).withColumn("size_class", F.lit(-1))
    columns = ["doc_id", "region", "size_class", "n"]
    path = new_output_dir(spark, "regions")
    one_each.join(_regions(everywhere, words, percent, 0), "node").select(*columns).write.parquet(path)
    chosen = spark.read.parquet(path)

    def above(size: float, rows: DataFrame) -> DataFrame:
        path = new_output_dir(spark, "large-regions")
        rows.groupBy("region").agg(F.sum("n").alias("total")).where(F.col("total") > size).select("region").write.parquet(path)
        return spark.read.parquet(path)

    large = above(CUT_ABOVE * region_size, chosen)
    for cut in range(1, CUTS):
        if large.isEmpty():
            break
        within = texts.join(beside_texts(chosen.join(large, "region", "left_semi").select("doc_id", "region", "size_class")), "doc_id")
        path = new_output_dir(spark, "regions")
        again = one_each.join(_regions(within, words, percent, cut), "node").select(*columns)
        chosen.join(large, "region", "left_anti").select(*columns).unionByName(again).write.parquet(path)
        chosen = spark.read.parquet(path)
        large = above(CUT_ABOVE * region_size, chosen)
    large = above(region_size, chosen)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text").to_pylist(), words))
            for s in range(0, len(found), 500):
                part = found[s : s + 500]
                offsets = np.cumsum([0, *(len(x) for _, x in part)])
                values = np.concatenate([x for _, x in part]).astype(np.int64)
                columns = [
                    batch.column("region").take(pa.array([i for i, _ in part])),
                    pa.array([set_name(x) for _, x in part]),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["region", "node", "shingles"])

    def sets(rows: DataFrame) -> DataFrame:
        return texts.join(beside_texts(rows.select("doc_id", "region")), "doc_id").select("region", "text").mapInArrow(
            collect, "region long, node long, shingles array<bigint>"
        )

    found = new_output_dir(spark, "set-links")
    _within_tasks(sets(chosen.join(large, "region", "left_anti")), percent).write.parquet(found)
    links = spark.read.parquet(found)
    if not large.isEmpty():
        path = new_output_dir(spark, "large-region-sets")
        sets(chosen.join(large, "region", "left_semi")).write.parquet(path)
        links = links.unionByName(_across_tasks(spark.read.parquet(path), percent, region_size))

    groups = connected_components(links)
    component = named.where("node is not null").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = component.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = groups.join(smallest, "component").select("node", "component_id").unionByName(
        one_each.join(groups, "node", "left_anti").select("node", F.col("doc_id").alias("component_id"))
    )
    return named.join(names, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked ``documents``: the one with the smallest doc_id, null last.

    Texts without a word link with nothing; of those, one row stays per doc_id
    and text. Missing and repeated ids are no hindrance.
    """
    rows = numbered(documents)
    linked = link_documents(rows.select(F.col(ROW).alias("doc_id"), "text"), words, percent)
    names = rows.select(ROW, "doc_id", F.xxhash64("text").alias("text_hash"))
    wordless = F.col("n_shingles") == 0
    members = names.join(linked.withColumnRenamed("doc_id", ROW), ROW).select(
        ROW,
        "doc_id",
        F.when(wordless, F.xxhash64("doc_id", "text_hash")).otherwise(F.col("component_id")).alias("group"),
        wordless.alias("wordless"),
    )
    path = new_output_dir(documents.sparkSession, "group-members")
    members.write.parquet(path)
    members = documents.sparkSession.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW]
    shared = members.groupBy("group", "wordless").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    path = new_output_dir(documents.sparkSession, "surplus-rows")
    members.join(shared, ["group", "wordless"]).where(F.col(ROW) != F.col("first")).select(ROW).write.parquet(path)
    return rows.join(beside_texts(documents.sparkSession.read.parquet(path)), ROW, "left_anti").drop(ROW)
