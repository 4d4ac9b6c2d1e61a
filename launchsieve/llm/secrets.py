"""Secret scan over a ledger of content-addressed blobs.

Every version of a file is addressed by the SHA-256 of its text. The ledger
records which blob was scanned with which version of the rules and what was
found; only unseen pairs are scanned, once for all copies, and the findings are
joined back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from launchsieve.llm.scratch import Scratch

#: Raise this when a rule changes: every blob is then scanned again.
RULES_VERSION = 1
#: Kind, pattern, group that holds the secret and its least length; a shorter match is dropped.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"), 0, 0),
    ("code_host_token", re.compile(r"gh[opsur]_[A-Za-z0-9]{36,}"), 0, 0),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 0, 0),
]
BASE_KINDS = ("assign", "access", "hex")
#: A text holds no match of a rule unless it holds one of these (lower-cased for the first rule).
_SIGNS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("AKIA",), "private_key": ("PRIVATE KEY",), "code_host_token": ("gh",), "web_token": ("eyJ",)}
_FINDINGS = "struct<kind:string,start:int,end:int>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match in code points, by start, then in the order of the rules."""
    found, lowered = [], text.lower()
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if kind in _SIGNS and not any(x in (lowered if kind == "assign" else text) for x in _SIGNS[kind]):
            continue
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x.as_py() or "")] for x in batch.column("text")]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch([batch.column("blob"), pa.array(found, kind)], ["blob", "findings"])


def scan_secrets(versions: DataFrame, ledger: str | None = None) -> DataFrame:
    """(doc_id, blob, findings) of every row of ``versions`` (doc_id, text).

    ``ledger`` is a folder that earlier runs may have filled; this run appends
    what it scans. Without one, a new ledger is made in the shared folder. A null
    text counts as empty. Repeated rows each get the findings of their blob; an
    empty table gives an empty result and leaves the ledger as it is.
    """
    spark = versions.sparkSession
    scratch = Scratch(spark, "secret-scan")
    ledger = ledger or f"{scratch.root}/ledger"
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths = scratch.store(texts.select("doc_id", "blob"), "paths")
    unseen = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    schema = f"blob binary, findings array<{_FINDINGS}>, rules_version int"
    try:
        known = spark.read.schema(schema).parquet(ledger).where(F.col("rules_version") == RULES_VERSION)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    except AnalysisException:
        pass  # the ledger's folder does not exist yet
    unseen = unseen.select("doc_id", F.col("blob").alias("own"))
    fresh = texts.select("doc_id", "text").join(unseen, "doc_id").where(F.unhex(F.sha2("text", 256)) == F.col("own"))
    fresh = fresh.select(F.col("own").alias("blob"), "text").mapInArrow(_scan, f"blob binary, findings array<{_FINDINGS}>")
    fresh.withColumn("rules_version", F.lit(RULES_VERSION)).write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger).where(F.col("rules_version") == RULES_VERSION).select("blob", "findings")
    return paths.join(known.dropDuplicates(["blob"]), "blob")


def _listing(findings: str) -> F.Column:
    return F.array_join(F.expr(f"transform({findings}, x -> concat(x.kind, ':', x.start, ':', x.end))"), ",")


def secret_report(versions: DataFrame, ledger: str | None = None) -> DataFrame:
    """One row per document: matches per basic kind, a digest of the basic spans, and all spans."""
    kinds = ", ".join(f"'{k}'" for k in BASE_KINDS)
    found = scan_secrets(versions, ledger).withColumn("base", F.expr(f"filter(findings, x -> x.kind in ({kinds}))"))
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listing("base"), 256).alias("base_sha256"), _listing("findings").alias("spans"))
