"""Bounded samples of labelled texts for fitting small models, and reproducible hold-outs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_remainder(key: Column, parts: int) -> Column:
    """CRC-32 of the key written as text, modulo ``parts``: the same for a key in every run."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 60_000, cut_long: bool = False
) -> list[tuple[object, str]]:
    """(label, text) of at most ``per_label`` documents for each label, chosen by a hash of the key.

    ``documents`` has (doc_id, text), ``labels`` (doc_id, label). The keys are
    chosen before any text is read, so the texts of all other documents never
    move. Null texts are passed over, and so are those longer than ``max_chars``
    unless ``cut_long`` takes their beginning. That bounds what reaches the driver.
    """
    known = (
        labels.select("doc_id", "label")
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .dropDuplicates()
        .withColumn("hash", F.xxhash64("doc_id"))
        .withColumn("band", F.shiftright("hash", 52))
    )
    # bands of hashes are counted first, so that only the lowest ones of a frequent label are sorted
    below = F.sum("count").over(Window.partitionBy("label").orderBy("band")) - F.col("count")
    bands = known.groupBy("label", "band").count().withColumn("below", below).where(F.col("below") < per_label)
    chosen = (
        known.join(F.broadcast(bands.select("label", "band")), ["label", "band"])
        .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("hash", "doc_id")))
        .where(F.col("place") <= per_label)
        .select("doc_id", "label", "place")
    )
    rows = (
        documents.select("doc_id", F.substring("text", 1, max_chars).alias("text") if cut_long else "text")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .select("label", "place", "doc_id", "text")
        .collect()
    )
    rows.sort(key=lambda r: (str(r["label"]), r["place"], r["text"]))
    return [(r["label"], r["text"]) for r in rows]
