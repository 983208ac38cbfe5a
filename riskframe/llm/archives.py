"""Web pages as WARC archives: written by Spark, read back in parallel and verified.

An archive can be cut anywhere for reading, and a payload may itself hold text
that looks like a record. So readers only propose: every place with the
record mark gives a candidate and, from its declared length, the place of its
successor. Pointer jumping from the start of each file keeps the candidates
that the chain reaches; marks inside payloads are never reached.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import new_output_dir

MARK = "WARC/1.0\r\n"
_BREAK = "\r\n\r\n"
_ID = "urn:page:"
_BASE32_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Ids of repeated pages that a broadcast may hold; more are joined by a shuffle.
_BROADCAST_ROWS = 1_000_000


def payload_digest(data: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits make four of base 32."""
    digest = F.sha1(data.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _BASE32_DIGITS, _BASE32)


def write_archive(pages: DataFrame, path: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to WARC files in ``path``.

    Of the pages whose payloads are equal and have ``least`` bytes or more, the
    one with the smallest page_id is a response; the others revisit it, without
    a payload but with its digest and length. A null html is an empty payload,
    a null url has no target line and a null page_id is written as an empty one.
    Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(html)
    own = pages.select("page_id", "url", html.alias("html"), size.alias("size"), payload_digest(html).alias("digest"))
    firsts = (
        own.where(F.col("size") >= least)
        .groupBy("digest", "size")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select(F.col("digest").alias("of_digest"), F.col("size").alias("of_size"), "first")
    )
    small = firsts.count() <= _BROADCAST_ROWS
    equal = (F.col("digest") == F.col("of_digest")) & (F.col("size") == F.col("of_size"))
    marked = own.join(F.broadcast(firsts) if small else firsts, equal, "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit(MARK),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), page_id, F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
        F.lit("\r\n\r"),  # the writer's line break ends the record
    )
    marked.select(record.alias("record")).write.text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the record marks of each file, with the split it was read from."""
    return (
        spark.read.option("lineSep", MARK)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.xxhash64("value").alias("content"),
        )
    )


def _field(head: Column, name: str) -> Column:
    """A header's value; null if there is none. Only line feeds end a line, whatever else a value holds."""
    return F.nullif(F.regexp_extract(head, rf"(?dim)^{name}: *(.*?)\r?$", 1), F.lit(""))


def _parsed(value: Column) -> list[Column]:
    """Columns that a record's text gives; the payload is what follows the HTTP header."""
    head, data = F.substring_index(value, _BREAK, 1), value.cast("binary")
    block = F.substring(data, F.octet_length(head) + 5, F.octet_length(data))
    http = F.substring_index(block.cast("string"), _BREAK, 1)
    payload = F.substring(block, F.octet_length(http) + 5, F.octet_length(block) - F.octet_length(http) - 8)
    kind = _field(head, "WARC-Type")
    page = lambda name: F.regexp_extract(_field(head, name), f"<{_ID}(.*)>", 1)
    return [
        kind.alias("record_type"),
        page("WARC-Record-ID").alias("page_id"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(kind == "revisit", _field(http, "Content-Length").try_cast("long"))
        .otherwise(F.octet_length(payload).cast("long"))
        .alias("payload_bytes"),
        F.when(kind == "revisit", F.substring_index(_field(head, "WARC-Payload-Digest"), ":", -1))
        .otherwise(payload_digest(payload))
        .alias("payload_digest"),
        _field(head, "WARC-Target-URI").alias("url"),
    ]


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 reaches; every round doubles the length of the jumps."""
    n = len(offsets)
    jump = np.searchsorted(offsets, successors)
    jump = np.where((jump < n) & (offsets[np.minimum(jump, n - 1)] == successors) & (successors > offsets), jump, n)
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, bool)
    reached[:1] = n > 0 and offsets[0] == 0
    for _ in range(max(1, n).bit_length()):
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
    return reached[:n]


def _verified(file: pd.DataFrame) -> pd.DataFrame:
    """Of one file's candidates, the records of its chain and the chunks inside their payloads."""
    file = file.sort_values("offset", ignore_index=True)
    offsets, successors = file["offset"].to_numpy(np.int64), file["successor"].to_numpy(np.int64)
    reached = reachable(offsets, successors)
    end = offsets[-1] + file["bytes"].iloc[-1]
    complete = reached & (np.isin(successors, offsets) | (successors == end)) & (successors > offsets)
    owner = np.maximum.accumulate(np.where(reached, np.arange(len(file)), -1))
    file["record"] = offsets[np.maximum(owner, 0)]
    file["whole"] = complete & (successors - offsets == file["bytes"].to_numpy())
    return file[(owner >= 0) & complete[np.maximum(owner, 0)]]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``, digests and lengths taken from the payloads read.

    page_id and refers_to (text), record_type, payload_bytes, payload_digest,
    url. Files are read in splits of any size. A file whose chain breaks gives
    the records before the break; a folder without records gives no rows.
    """
    head = F.substring_index("value", _BREAK, 1)
    length = _field(head, "Content-Length").try_cast("long")
    mark = len(MARK)
    chunks = _chunks(spark, path)
    order = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    candidates = (
        chunks.select(
            "file",
            "block",
            "content",
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length("value") + mark).cast("long").alias("bytes"),
            (F.octet_length(head) + mark + length + 2 * len(_BREAK)).alias("record_bytes"),
            *_parsed(F.col("value")),
        )
        # what precedes a file's first mark is a chunk, too
        .withColumn("offset", F.coalesce(F.sum("bytes").over(order), F.lit(0)) - mark)
        .where("offset >= 0")
        .withColumn("successor", F.col("offset") + F.coalesce("record_bytes", F.lit(0)))
        .drop("row", "record_bytes")
    )
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in candidates.schema]
    verified = candidates.groupBy("file").applyInPandas(_verified, ", ".join([*fields, "record long", "whole boolean"]))
    kept = new_output_dir(spark, "archive-records")
    verified.write.parquet(kept)
    records = spark.read.parquet(kept)
    columns = ["page_id", "refers_to", "record_type", "payload_bytes", "payload_digest", "url"]
    whole = records.where("whole").select(*columns)
    parts = records.where("not whole").select("file", "block", "content", "record", "offset")
    pieces = parts.count()
    if not pieces:
        return whole
    # payloads with marks inside: fetch their chunks and put them together again
    where = parts.select("file", "block", "content").distinct()
    texts = chunks.join(F.broadcast(where) if pieces <= _BROADCAST_ROWS else where, ["file", "block", "content"])
    joined = (
        parts.join(texts.dropDuplicates(["file", "block", "content"]), ["file", "block", "content"])
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("chunks"))
        .select(F.array_join(F.col("chunks.value"), MARK).alias("value"))
    )
    return whole.unionByName(joined.select(*_parsed(F.col("value"))))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to ``path`` and read the archives back: one row per page.

    page_id, payload_bytes and payload_digest (of the full payload),
    record_type, refers_to (the page a revisit repeats, else null), url.
    """
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archive(pages.sparkSession, path).select(
        F.nullif("page_id", F.lit("")).cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.nullif("refers_to", F.lit("")).cast(kind).alias("refers_to"),
        "url",
    )
