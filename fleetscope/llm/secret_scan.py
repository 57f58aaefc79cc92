"""Secret scan over every version of every file, with a ledger of what has been scanned before."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_dir
from fleetscope.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; shorter matches are dropped after matching."""

    kind: str
    pattern: re.Pattern
    shortest: int
    group: int = 0
    #: Lower-case texts of which a match holds at least one; none: always search.
    hints: tuple[str, ...] = ()

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        if self.hints and not any(h in lowered for h in self.hints):
            return []
        return [m.span() for m in self.pattern.finditer(text) if m.end(self.group) - m.start(self.group) >= self.shortest]


ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Rules by version. Changing a version's rules needs a new version, so that old blobs are scanned again.
RULES: dict[str, tuple[Rule, ...]] = {
    "base-1": (
        Rule("assign", re.compile(ASSIGNMENT, re.ASCII | re.IGNORECASE), 6, 2, ("password", "passwd", "secret", "token", "api")),
        Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 20, 0, ("akia",)),
        Rule("hex", re.compile(r"[0-9a-f]{24,}"), 24),
    ),
    "keys-1": (
        Rule("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 40, 0, ("private key",)),
        Rule("signed_token", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 40, 0, ("eyj",)),
    ),
}
LEDGER = "blob string, rule_version string, findings array<struct<start: int, rank: int, kind: string, end: int>>"


def _scan(rules: dict[str, tuple[Rule, ...]]):
    ranks = {rule.kind: i for i, rule in enumerate(r for version in rules.values() for r in version)}
    finding = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"blob": [], "rule_version": [], "findings": []}
            for blob, text, versions in zip(*(batch.column(c) for c in ("blob", "text", "versions")), strict=True):
                text = text.as_py() or ""
                lowered = text.lower()
                for version in versions.as_py():
                    found = [(a, ranks[r.kind], r.kind, b) for r in rules[version] for a, b in r.spans(text, lowered)]
                    rows["blob"].append(blob.as_py())
                    rows["rule_version"].append(version)
                    rows["findings"].append([dict(zip(("start", "rank", "kind", "end"), f, strict=True)) for f in sorted(found)])
            yield pa.RecordBatch.from_arrays([pa.array(rows["blob"], pa.string()), pa.array(rows["rule_version"], pa.string()), pa.array(rows["findings"], pa.list_(finding))], list(rows))

    return scan


def scan_new_blobs(versions: DataFrame, ledger: DataFrame, rules: dict[str, tuple[Rule, ...]] = RULES) -> DataFrame:
    """Ledger rows for the pairs of content and rule version that ``ledger`` lacks.

    ``versions`` holds path and text, a row for each historical version of a file. Equal texts are one blob, named by
    their SHA-256 hash and scanned once, whatever their number of paths. A null text counts as empty.
    """
    blobs = versions.select("path", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    one_path = blobs.groupBy("blob").agg(F.min("path").alias("path"))
    seen = ledger.groupBy("blob").agg(F.collect_set("rule_version").alias("seen"))
    every = F.array(*map(F.lit, rules))
    unseen = (
        one_path.join(seen, "blob", "left")
        .select("blob", "path", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("versions"))
        .where(F.size("versions") > 0)
        .withColumnsRenamed({"blob": "new_blob", "path": "new_path"})
    )
    texts = blobs.join(unseen, F.expr("path <=> new_path AND blob = new_blob")).select("blob", "text", "versions")
    return texts.mapInArrow(_scan(rules), LEDGER).dropDuplicates(["blob", "rule_version"])


def scan_history(versions: DataFrame, ledger_path: str, rules: dict[str, tuple[Rule, ...]] = RULES) -> DataFrame:
    """Findings of every path's versions: path, blob, findings (start, rank, kind, end; in that order).

    Only blobs and rule versions missing from the ledger at ``ledger_path`` are scanned; they are appended
    to it, so the next run starts from there. Offsets are code points, ends exclusive. Each row of
    ``versions`` gives one row; repeated rows are kept, and other columns are ignored.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    scan_new_blobs(versions, spark.read.schema(LEDGER).parquet(ledger_path), rules).write.mode("append").parquet(ledger_path)
    found = spark.read.schema(LEDGER).parquet(ledger_path).where(F.col("rule_version").isin(list(rules)) & (F.size("findings") > 0))
    # Two runs at once may both have entered a blob.
    found = found.dropDuplicates(["blob", "rule_version"])
    by_blob = found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))
    paths = versions.select("path", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return paths.join(by_blob, "blob", "left").select("path", "blob", F.coalesce("findings", F.array().cast(by_blob.schema["findings"].dataType)).alias("findings"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base spans, and all spans."""
    versions = read_table(spark, root, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_history(versions, f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}")
    base = [rule.kind for rule in RULES["base-1"]]
    joined = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(findings, f -> f.kind = '{kind}')) AS LONG) AS n_{kind}") for kind in base]
    of_base = f"filter(findings, f -> f.rank < {len(base)})"
    return found.select(F.col("path").alias("doc_id"), *counts, F.expr(f"sha2({joined.format(of_base)}, 256) AS base_sha256"), F.expr(f"{joined.format('findings')} AS spans"))
