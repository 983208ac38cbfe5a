"""Which tokens of two tokenizers cover the same characters of a text.

Both token sequences cover the same bytes. An end that they share near the
middle of a text cuts it into two smaller alignments, which are cut again until
an interval holds no shared end: its tokens form one group. The intervals of
many texts are cut at once, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.numbering import ROW
from riskframe.llm.token_ids import PartEncoder, byte_encoder, parts, per_text, piece_encoder, slices, spans
from riskframe.session import new_output_dir

#: Places around the middle that are tried one by one before a whole interval is searched.
_NEAR = 8
#: Pairs that make up this share of all are broadcast; so there are at most as many as its inverse.
COMMON = 1 / 50_000
_TEXTS = 1 << 20
#: Bytes of text aligned at once; this bounds the arrays over their tokens and links.
_SLICE = 1_000_000
#: Digits of the largest token id.
DIGITS = 6


def shared_ends(a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both have, in order.

    ``a`` and ``b`` hold the ascending byte offsets at which tokens end, for
    many texts one after the other; the counts say how many tokens a text has.
    Every text has one at least and ends alike in both.
    """
    a_stop, b_stop = np.cumsum(a_counts), np.cumsum(b_counts)
    cuts_a, cuts_b = [a_stop - 1], [b_stop - 1]
    # an interval: tokens low .. high - 1 of a and the tokens of b over the same bytes
    low, high, b_low, b_high = a_stop - a_counts, a_stop, b_stop - b_counts, b_stop
    while True:
        divisible = (high - low > 1) & (b_high - b_low > 1)
        low, high, b_low, b_high = low[divisible], high[divisible], b_low[divisible], b_high[divisible]
        if not len(low):
            break
        middle = (low + high) // 2 - 1
        at = np.full(len(low), -1)
        open_ = np.arange(len(low))
        for step in range(_NEAR):
            probe = middle[open_] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (probe >= low[open_]) & (probe < high[open_] - 1)
            tried, probe = open_[inside], probe[inside]
            shared = b[np.searchsorted(b, a[probe])] == a[probe]
            at[tried[shared]] = probe[shared]
            open_ = open_[(at[open_] < 0) & (high[open_] - low[open_] - 1 > step + 1)]
            if not len(open_):
                break
        if len(open_):  # nothing near the middle: the nearest shared end of the whole interval
            lengths = high[open_] - low[open_] - 1
            probe, owner = spans(low[open_], lengths), np.repeat(open_, lengths)
            shared = b[np.searchsorted(b, a[probe])] == a[probe]
            probe, owner = probe[shared], owner[shared]
            nearest = np.lexsort((np.abs(probe - middle[owner]), owner))
            owner, probe = owner[nearest], probe[nearest]
            first = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
            at[owner[first]] = probe[first]
        cut = at >= 0
        low, high, b_low, b_high, at = low[cut], high[cut], b_low[cut], b_high[cut], at[cut]
        b_at = np.searchsorted(b, a[at])
        cuts_a.append(at)
        cuts_b.append(b_at)
        # halves stay in the order of the texts, in which bisection is fast
        low, high = np.stack([low, at + 1], axis=1).ravel(), np.stack([at + 1, high], axis=1).ravel()
        b_low, b_high = np.stack([b_low, b_at + 1], axis=1).ravel(), np.stack([b_at + 1, b_high], axis=1).ravel()
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def overlaps(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all tokens that share a byte, one entry per pair of tokens.

    A group with one token on either side links it with all others; only in
    the rest are ends compared.
    """
    na, nb = np.diff(np.r_[-1, cuts_a]), np.diff(np.r_[-1, cuts_b])
    first_a, first_b = cuts_a - na + 1, cuts_b - nb + 1
    plain = np.minimum(na, nb) == 1
    links = np.maximum(na, nb)[plain]
    step = spans(np.zeros(plain.sum(), np.int64), links)
    left = np.repeat(first_a[plain], links) + step * np.repeat(na[plain] > 1, links)
    right = np.repeat(first_b[plain], links) + step * np.repeat(nb[plain] > 1, links)
    rows_a, rows_b = spans(first_a[~plain], na[~plain]), spans(first_b[~plain], nb[~plain])
    inner = rows_b[~np.isin(rows_b, cuts_b)]  # an end of b inside a token of a
    return (
        np.concatenate([left, rows_a, np.searchsorted(a, b[inner])]),
        np.concatenate([right, np.searchsorted(b, a[rows_a]), inner]),
    )


def _written(ids: np.ndarray, last: np.ndarray, between: int, after: int) -> np.ndarray:
    """Rows of digits and a closing sign for each id: ``after`` for the last one of a group, else ``between``."""
    powers = 10 ** np.arange(9, -1, -1)
    digits = ids[:, None].astype(np.int64) // powers
    written = np.where((digits > 0) | (powers == 1), digits % 10 + 48, 0).astype(np.uint8)
    return np.concatenate([written, np.where(last, after, between).astype(np.uint8)[:, None]], axis=1)


class Aligner:
    """Aligns texts under a byte-level rank file (a) and a sentence-piece model (b)."""

    def __init__(self, ranks: str, model: str) -> None:
        (self.a, a_bytes), (self.b, b_bytes) = byte_encoder(ranks), piece_encoder(model)
        self.a_bytes, self.b_bytes = a_bytes, b_bytes
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (a_bytes, b_bytes))
        self.a_text = _written(np.arange(len(a_bytes)), np.zeros(len(a_bytes), bool), 44, 44)[:, 10 - DIGITS :]
        self.b_text = _written(np.arange(len(b_bytes)), np.zeros(len(b_bytes), bool), 44, 44)[:, 10 - DIGITS :]

    def _tokens(self, encoder: PartEncoder, distinct: list[str], codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = encoder.ids(distinct, codes)
        return ids.astype(np.int64), per_text(sizes, counts)

    def align(self, texts: pa.Array) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """([n_a, n_b, n_groups, n_links], digests, text of each linked id pair, pair, occurrences)."""
        distinct, codes, counts = parts(texts)
        (a, na), (b, nb) = (self._tokens(e, distinct, codes, counts) for e in (self.a, self.b))
        good = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
        for encoder, ids, n, tokens in ((self.a, a, na, self.a_bytes), (self.b, b, nb, self.b_bytes)):
            changed = np.array([p in encoder.changed for p in distinct], bool)
            ends = np.cumsum(n)
            for k in np.flatnonzero(good & (per_text(changed[codes], counts) > 0)):
                good[k] = b"".join(tokens[i] for i in ids[ends[k] - n[k] : ends[k]]) == b" " + texts[k].as_py().encode()
        a, b = a[np.repeat(good, na)], b[np.repeat(good, nb)]
        na, nb = na * good, nb * good
        own = np.flatnonzero(good)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        cuts_a, cuts_b = shared_ends(a_ends, b_ends, na[own], nb[own])
        i, j = overlaps(a_ends, b_ends, cuts_a, cuts_b)
        owner = np.repeat(np.arange(len(texts)), na)
        groups = np.bincount(owner[cuts_a], minlength=len(texts))
        links = np.bincount(owner[i], minlength=len(texts))
        # texts, ids of a and ids of b in one number, so that one sort finds the distinct pairs of each text
        pair = np.sort((owner[i] << 40) | (a[i] << 20) | b[j])
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
        times = np.diff(np.r_[first, len(pair)])
        digests = self._digests(a, b, cuts_a, cuts_b, na, nb)
        return [na, nb, groups, links], digests, pair[first] >> 40, pair[first] & ((1 << 40) - 1), times

    def _digests(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, na: np.ndarray, nb: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3; empty for a text without tokens."""
        ga, gb = np.diff(np.r_[-1, cuts_a]), np.diff(np.r_[-1, cuts_b])
        width = self.a_text.shape[1]
        written = np.empty((len(a) + len(b), width), np.uint8)
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(gb) - gb, ga)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(ga), gb)
        written[at_a], written[at_b] = self.a_text[a], self.b_text[b]
        written[at_a[cuts_a], -1], written[at_b[cuts_b], -1] = ord("|"), ord(";")
        sizes = (written > 0).sum(axis=1)
        data = memoryview(written[written > 0].tobytes())
        ends = np.cumsum(per_text(sizes, na + nb))
        starts = np.r_[0, ends[:-1]]
        return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(starts.tolist(), ends.tolist())]


def align_tokenizers(documents: DataFrame, ranks: str, model: str) -> DataFrame:
    """One row per document: how the tokens of two tokenizers match over its whole text.

    ``ranks`` is a byte-level rank file (a), ``model`` a sentence-piece model (b).
    doc_id, n_a and n_b (tokens), n_groups (smallest groups over the same
    bytes), n_links (token pairs that share bytes), n_best (links whose id pair
    occurs in as many documents as any pair of their id in a), count_sum (those
    document numbers, over all links) and groups_sha256. A text that is null,
    empty or not restored by both has no tokens: zeros and an empty digest.
    Rows may share a doc_id; other columns are ignored.
    """
    spark = documents.sparkSession

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            for start, texts in slices(batch.column("text"), _SLICE):
                for s in range(0, len(texts), _TEXTS):
                    some = texts.slice(s, _TEXTS)
                    numbers, digests, owner, pair, times = aligner.align(some)
                    offsets = pa.array(np.searchsorted(owner, np.arange(len(some) + 1)), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(batch.column(c).slice(start + s, len(some)) for c in (ROW, "doc_id")),
                            *(pa.array(n, pa.int64()) for n in numbers),
                            pa.array(digests, pa.string()),
                            pa.ListArray.from_arrays(offsets, pa.array(pair)),
                            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                        ],
                        [ROW, "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                    )

    path = new_output_dir(spark, "token-alignment")
    documents.select(F.monotonically_increasing_id().alias(ROW), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align,
        f"{ROW} long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<bigint>, times array<int>",
    ).write.parquet(path)
    aligned = spark.read.parquet(path)

    path = new_output_dir(spark, "token-pairs")
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    # an id of a meets at most the whole vocabulary of b
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 20)))
    counted.select("pair", "count", (F.col("count") == most).alias("best")).write.parquet(path)
    pairs = spark.read.parquet(path)
    least = (pairs.agg(F.sum("count")).first()[0] or 0) * COMMON
    common = pairs.where(F.col("count") >= least)

    links = aligned.select(ROW, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(ROW, "link.pairs", "link.times")
    met = links.join(F.broadcast(common), F.col("pairs") == F.col("pair"), "left")
    rare = met.where("pair is null").select(ROW, "pairs", "times").join(pairs.where(F.col("count") < least), F.col("pairs") == F.col("pair"))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy(ROW).agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
        )

    both = sums(met.where("pair is not null")).unionByName(sums(rare)).groupBy(ROW).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    nothing = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(both, ROW, "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", nothing).alias("n_best"), F.coalesce("count_sum", nothing).alias("count_sum"), "groups_sha256"
    )
