"""Token ids in compact shards: Re-Pair grammars with random access.

A shard holds the ids of consecutive documents. Pairs of neighbouring symbols
that occur often are replaced by a new symbol, again and again; the shard keeps
the shorter sequence, the rule of each new symbol and the number of ids that it
stands for. Those lengths find any id without decoding what comes before it.
No rule reaches across the end of a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.token_ids import parts, per_text, slices, word_encoder
from riskframe.session import new_output_dir

#: Ids in a shard, and ids that one task sorts and packs into shards.
SHARD_IDS = 2_000_000
TASK_IDS = 16_000_000
#: A pair is worth a rule from so many occurrences on.
LEAST = 8
#: Replacing ends when a round shortens the sequence by less than this share.
GAIN = 0.01
_SHARD = (
    "part int, start_in_part long, n_ids long, first_rule long, symbols binary, rules binary, rule_lengths binary, "
    "doc_ids array<bigint>, doc_symbols array<int>"
)


def compress(ids: np.ndarray, first_rule: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): rule k is the pair that symbol ``first_rule`` + k stands for.

    Each round counts all pairs and replaces, from the most frequent one down,
    all that cannot overlap with one taken before. ``ids`` are of an unsigned
    type, whose range limits the number of rules.
    """
    room = np.iinfo(ids.dtype).max
    shift = np.uint64(8 * ids.itemsize)
    wide = np.uint32 if ids.itemsize == 2 else np.uint64
    symbols, rules = ids, np.zeros((0, 2), ids.dtype)
    closed = np.zeros(first_rule, bool)  # symbols whose last id ends a document
    if end_id < first_rule:
        closed[end_id] = True
    while len(symbols) > 1:
        keys = (symbols[:-1].astype(wide) << wide(shift)) | symbols[1:]
        ordered = np.sort(keys[~closed[symbols[:-1]]])
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
        counts = np.diff(np.r_[starts, len(ordered)])
        often = counts >= LEAST
        pairs, counts = ordered[starts[often]], counts[often]
        if not len(pairs):
            break
        pairs = pairs[np.argsort(-counts, kind="stable")]
        left, right = (pairs >> wide(shift)).astype(np.int64), (pairs & wide(room)).astype(np.int64)
        chosen = _apart(left.tolist(), right.tolist())[: room + 1 - len(closed)]
        if not len(chosen):
            break
        taken = pairs[chosen]
        new = len(closed) + np.arange(len(taken))
        begins, ends = np.zeros((2, len(closed)), bool)
        begins[left[chosen]] = ends[right[chosen]] = True
        at = np.flatnonzero(begins[symbols[:-1]] & ends[symbols[1:]] & ~closed[symbols[:-1]])
        order = np.argsort(taken)
        found = np.minimum(np.searchsorted(taken[order], keys[at]), len(taken) - 1)
        same = taken[order][found] == keys[at]
        at, found = at[same], new[order][found[same]]
        # in a row of equal symbols every other pair is replaced
        row = np.cumsum(np.r_[True, np.diff(at) != 1][: len(at)]) - 1
        first = np.flatnonzero(np.r_[True, np.diff(row) != 0][: len(row)])
        alternate = (np.arange(len(at)) - first[row]) % 2 == 0 if len(at) else np.zeros(0, bool)
        at, found = at[alternate], found[alternate]
        symbols = symbols.copy()
        symbols[at] = found
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        before = len(symbols)
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.stack([left[chosen], right[chosen]], axis=1).astype(ids.dtype)])
        closed = np.r_[closed, closed[right[chosen]]]
        if before - len(symbols) < GAIN * before:
            break
    return symbols, rules


def _apart(left: list[int], right: list[int]) -> np.ndarray:
    """Places of pairs that never overlap: no symbol begins one of them and ends another."""
    begins: set[int] = set()
    ends: set[int] = set()
    chosen = []
    for place, (a, b) in enumerate(zip(left, right)):
        if a in ends or b in begins or (a == b and (a in begins or a in ends)):
            continue
        begins.add(a)
        ends.add(b)
        chosen.append(place)
    return np.array(chosen, np.int64)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for; a rule refers only to earlier ones."""
    lengths = np.zeros(len(rules), np.int64)
    while len(open_ := np.flatnonzero(lengths == 0)):
        sides = rules[open_].astype(np.int64) - first_rule
        each = np.where(sides < 0, 1, lengths[np.maximum(sides, 0)])
        lengths[open_] = np.where((each > 0).all(axis=1), each.sum(axis=1), 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (pairs := symbols >= first_rule).any():
        starts = np.cumsum(1 + pairs) - 1 - pairs
        rule = rules[symbols[pairs].astype(np.int64) - first_rule]
        out = np.empty(len(symbols) + len(rule), symbols.dtype)
        out[starts] = symbols
        out[starts[pairs]], out[starts[pairs] + 1] = rule[:, 0], rule[:, 1]
        symbols = out
    return symbols


def ids_between(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard row; only the symbols that hold them are decoded."""
    kind, first = _kind(shard["first_rule"]), shard["first_rule"]
    symbols, rules = np.frombuffer(shard["symbols"], kind), np.frombuffer(shard["rules"], kind).reshape(-1, 2)
    lengths = np.frombuffer(shard["rule_lengths"], np.uint32)
    upto = np.cumsum(np.r_[np.ones(first, np.int64), lengths][symbols])
    low, high = np.searchsorted(upto, [start, stop - 1], side="right")
    skipped = start - (upto[low - 1] if low else 0)
    return expand(symbols[low : high + 1], rules, first)[skipped : skipped + stop - start]


def _kind(first_rule: int) -> type:
    """Two bytes hold vocabularies that leave a fifth of the codes for rules, four bytes all others."""
    return np.uint16 if first_rule <= 52_000 else np.uint32


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids, n_ids): the ids of each whole text and ``end_id``, as little-endian bytes.

    A null or empty text has the end id alone.
    """
    from tokenizers import Tokenizer

    kind = _kind(Tokenizer.from_file(tokenizer).get_vocab_size())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                distinct, codes, counts = parts(texts)
                ids, sizes = encoder.ids(distinct, codes)
                sizes = per_text(sizes, counts)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype(kind)
                sizes = sizes + 1
                offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32) * ids.itemsize
                data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), data, pa.array(sizes)], ["doc_id", "ids", "n_ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids binary, n_ids long")


def write_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all ``documents`` (doc_id, text) to shards under ``path``, in ascending doc_id order.

    Texts are encoded where they lie, and only ids are sorted. Documents without
    an id come first; rows with equal doc_id are ordered by their ids. A document
    is never divided, so a shard holds ``shard_ids`` ids or one longer document.
    ``path`` becomes a Parquet folder with one row per shard.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    first = Tokenizer.from_file(tokenizer).get_vocab_size()
    kind = _kind(first)
    encoded = new_output_dir(spark, "token-ids")
    encode_documents(documents, tokenizer, end_id).write.parquet(encoded)
    tokens = spark.read.parquet(encoded)
    total = tokens.agg(F.sum("n_ids")).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            sizes = np.array([len(h) for h in held])
            symbols, rules = compress(np.concatenate(held), first, end_id)
            lengths = rule_lengths(rules, first)
            upto = np.cumsum(np.r_[np.ones(first, np.int64), lengths][symbols])
            ends = np.searchsorted(upto, np.cumsum(sizes)) + 1
            row = {
                "part": part, "start_in_part": start, "n_ids": int(sizes.sum()), "first_rule": first,
                "symbols": symbols.tobytes(), "rules": rules.tobytes(), "rule_lengths": lengths.astype(np.uint32).tobytes(),
                "doc_ids": doc_ids, "doc_symbols": np.diff(np.r_[0, ends]).tolist(),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([
            ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()), ("first_rule", pa.int64()),
            ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())),
        ])
        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                own = np.frombuffer(ids.as_buffer(), kind)
                if held and size + len(own) > shard_ids:
                    yield shard()
                    start += size
                    doc_ids, held, size = [], [], 0
                doc_ids.append(doc_id)
                held.append(own)
                size += len(own)
        if held:
            yield shard()

    order = ["doc_id", F.xxhash64("ids"), "ids"]
    tokens.select("doc_id", "ids").repartitionByRange(max(1, -(-total // TASK_IDS)), *order[:2]).sortWithinPartitions(*order).mapInArrow(
        pack, _SHARD
    ).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards under ``path``, decoded: where its ids start, how many and their checksum.

    doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of
    the ids as little-endian 32-bit integers).
    """
    shards = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                kind, first = _kind(shard["first_rule"]), shard["first_rule"]
                symbols, rules = np.frombuffer(shard["symbols"], kind), np.frombuffer(shard["rules"], kind).reshape(-1, 2)
                lengths = np.r_[np.ones(first, np.int64), np.frombuffer(shard["rule_lengths"], np.uint32)]
                sizes = per_text(lengths[symbols], np.array(shard["doc_symbols"]))
                ids = memoryview(expand(symbols, rules, first).astype("<u4").tobytes())
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [
                    pa.array(np.full(len(sizes), shard["part"], np.int32)),
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(ends - sizes + shard["start_in_part"]),
                    pa.array(sizes),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    documents = shards.mapInArrow(decode, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # one row per task that wrote shards
    offsets = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return documents.join(F.broadcast(offsets), "part").select("doc_id", (F.col("at") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
