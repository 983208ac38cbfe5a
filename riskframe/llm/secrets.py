"""Secrets in versioned texts, scanned once per distinct content.

Every version of a file is addressed by the SHA-256 of its content. A ledger
remembers which contents each rule version has scanned; only unseen pairs are
scanned, and findings are joined back to every path that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_output_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    group: int
    shortest: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", group=0, shortest=20),
    Rule("hex", r"[0-9a-f]{24,}", group=0, shortest=24),
)
#: Matches that are listed before they join the text's other ones.
RUN = 256
_SPANS = "array<struct<start:int,end:int,kind:string>>"


def spans(text: Column, rule: Rule) -> Column:
    """Spans of one rule in code points: what lies between the matches tells where each begins."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast(_SPANS)

    def step(a: Column, m: Column) -> Column:
        begin = a["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.length(m["value"]) >= rule.shortest
        new = F.when(keep, F.array_append(a["new"], span)).otherwise(a["new"])
        return F.struct(end.alias("at"), new.alias("new"), a["spans"].alias("spans"))

    def run(a: Column, part: Column) -> Column:
        start = F.struct(a["at"].alias("at"), none.alias("new"), a["spans"].alias("spans"))
        return F.aggregate(part, start, step, lambda b: F.struct(b["at"].alias("at"), F.concat(b["spans"], b["new"]).alias("spans")))

    def all_spans(matches: Column) -> Column:
        # appending copies a list, so matches are taken in runs and the long list is copied once a run
        runs = F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(RUN)), lambda i: F.slice(matches, i, F.lit(RUN)))
        return F.aggregate(runs, F.struct(F.lit(0).alias("at"), none.alias("spans")), run)["spans"]

    return F.when(text.rlike(rule.pattern), F.transform(F.array(found), all_spans)[0]).otherwise(none)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the ledger; empty before the first scan."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, version, blob, spans) of every row of ``versions`` (path, version, content).

    ``ledger`` is a folder that all executors reach; it is made on first use.
    Contents that it knows are not scanned again, nor is a content twice that
    several paths hold. Spans are sorted by start and then by rule. If a scan
    stops before its contents are entered as seen, the next one repeats them
    and readers drop the repeats. A null content has no spans.
    """
    spark = versions.sparkSession
    addressed = versions.select("path", "version", "content", F.sha2(F.col("content").cast("binary"), 256).alias("blob"))
    seen = _read(spark, f"{ledger}/scanned", "blob string, rule string")
    names = F.array(*[F.lit(r.name) for r in rules])
    wanted = (
        addressed.where(F.col("blob").isNotNull())
        .groupBy("blob")
        .agg(F.min(F.struct("path", "version")).alias("first"))
        .join(seen.groupBy("blob").agg(F.collect_set("rule").alias("done")), "blob", "left")
        .select(F.col("blob").alias("known_as"), "first", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
        .where(F.size("todo") > 0)
    )
    one = F.struct("path", "version")
    fresh = addressed.join(wanted.hint("shuffle_hash"), (F.col("blob") == F.col("known_as")) & one.eqNullSafe(F.col("first")))
    each = [F.when(F.array_contains("todo", r.name), spans(F.col("content"), r)).alias(r.name) for r in rules]
    found = F.concat(*[F.coalesce(F.col(f"`{r.name}`"), F.array().cast(_SPANS)) for r in rules])
    scan = new_output_dir(spark, "secret-scan")
    fresh.select("blob", "todo", *each).select("blob", "todo", found.alias("spans")).write.parquet(scan)
    scanned = spark.read.parquet(scan)
    rule_of = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.name))])
    scanned.select("blob", F.explode("spans").alias("s")).select("blob", rule_of[F.col("s.kind")].alias("rule"), "s.*").write.mode(
        "append"
    ).parquet(f"{ledger}/findings")
    scanned.select("blob", F.explode("todo").alias("rule")).write.mode("append").parquet(f"{ledger}/scanned")

    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    kept = (
        _read(spark, f"{ledger}/findings", "blob string, rule string, start int, end int, kind string")
        .where(F.col("rule").isin([r.name for r in rules]))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    )
    return addressed.drop("content").join(kept, "blob", "left").select(
        "path", "version", "blob", F.coalesce("spans", F.array().cast(kept.schema["spans"].dataType)).alias("spans")
    )


def find_secrets(documents: DataFrame, ledger: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    spans lists kind:start:end of every secret in the whole text by start, then
    rule, in code points with exclusive ends; base_sha256 is its SHA-256. A null
    or empty text has none; rows that repeat a doc_id repeat in the result;
    other columns are ignored. Without ``ledger`` a new one is begun.
    """
    ledger = ledger or new_output_dir(documents.sparkSession, "secret-ledger")
    found = scan_versions(
        documents.select(F.col("doc_id").alias("path"), F.lit(0).alias("version"), F.col("text").alias("content")), ledger
    )
    written = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(written.cast("binary"), 256).alias("base_sha256"), written.alias("spans")
    )


def mask_secrets(documents: DataFrame, ledger: str | None = None, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    ``n_chars``, where there is one, follows the new text.
    """
    ledger = ledger or new_output_dir(documents.sparkSession, "secret-ledger")
    named = documents.select(F.col("doc_id").alias("path"), F.lit(0).alias("version"), F.col("text").alias("content"))
    found = scan_versions(named, ledger).where(F.size("spans") > 0).select(F.col("path").alias("key"), "blob", F.col("spans").alias("secrets")).distinct()
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        before = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        parts = F.when(s["start"] >= a["at"], F.concat(a["parts"], F.array(before, F.lit(mask)))).otherwise(a["parts"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), parts.alias("parts"))

    clean = F.aggregate(
        "secrets", start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text)))
    )
    same = F.col("doc_id").eqNullSafe(F.col("key")) & (F.sha2(text.cast("binary"), 256) == F.col("blob"))
    rows = documents.select("doc_id", "text", F.struct("*").alias("row")).join(found, same, "left")
    masked = rows.select("row", F.when(F.col("secrets").isNull(), text).otherwise(clean).alias("masked"))
    new = {"text": F.col("masked")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("masked").cast(documents.schema["n_chars"].dataType)
    return masked.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])
