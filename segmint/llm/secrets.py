"""Secret scans over every version of a set of files, one scan for each content.

A ledger remembers which contents (by SHA-256) were scanned under which version
of the rules, and what was found. A run scans the contents that the ledger
lacks and joins the findings to all paths that ever held them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.store import stored
from segmint.sources.store import work_root

RULES_VERSION = "3"
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules_version string, spans {SPANS}"


def _rule(pattern: str, flags: int = 0, keep: Callable[[re.Match], bool] | None = None):
    return re.compile(pattern, re.ASCII | flags), keep


# A private key, from its first line on. Lines may end in an escape (``\\n``, as in JSON) and be quoted or indented.
_GAP = r"""(?:\\+[nrt]|[\s"'`,;\\>|*\#])"""
_LINE_END = r"""(?=\s*(?:[\r\n"'`\\]|\Z))"""
_HEADER = r"(?:(?<![A-Za-z0-9-])|(?<=\\[nrt]))[A-Za-z][A-Za-z0-9-]*+:\x20(?:(?!\\+[nr]|-----|[A-Za-z0-9+/=]{60})[^\r\n])*+"
_PRIVATE_KEY = rf"""
    -----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?:
        # All up to the last line...
        (?:{_HEADER}|{_GAP}|[A-Za-z0-9+/=])*+ -----END\x20[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----
    |
        # ...or, without one, what looks like a key: long runs, runs with more than letters, and runs that fill a line.
        (?:{_GAP}*+ (?:
            (?:Proc-Type|DEK-Info):\x20?[\w,-]++
            | (?:Version|Comment|Hash|Charset|MessageID):(?:(?!\\+[nr]|[A-Za-z0-9+/=]{{60}})[^\r\n])*+
            | [A-Za-z0-9+/=]{{16,}}+
            | [A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+
            | [A-Za-z]++{_LINE_END}
        ))*+
    )
"""

#: Kind of secret -> its pattern, and which matches count. Findings that start together keep this order.
RULES = {
    "assign": _rule(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE, lambda m: m.end(2) - m.start(2) >= 8,
    ),
    "access": _rule(r"AKIA[A-Z0-9]{12,}"),
    "hex": _rule(r"[0-9a-f]{32,}"),
    "private_key": _rule(_PRIVATE_KEY, re.VERBOSE),
    "web_token": _rule(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "service_token": _rule(
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"
    ),
    # Passwords with other characters than the first rule takes, up to the closing quote or a space.
    "password": _rule(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*("[^"\r\n]{8,}"|'[^'\r\n]{8,}'|[^\s"'<>,;]{8,})""",
        re.IGNORECASE, lambda m: re.search(r"[^\w+/.=-]", m[1].strip("\"'")) is not None,
    ),
    "url_password": _rule(r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s:/@]++:[^\s/@]++@"),
}


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, by start."""
    found = []
    for order, (kind, (pattern, keep)) in enumerate(RULES.items()):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if keep is None or keep(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan the contents of ``versions`` that ``ledger`` lacks under the present rules.

    ``versions`` has ``path`` and ``text``, one row for each version of a file
    (a null text counts as empty). Returns the findings, ``path``, ``blob`` and
    ``spans`` for every row of ``versions``, and the ledger's new rows (see
    ``LEDGER``), to be appended to it once they are written.
    """
    addressed = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    paths = stored(addressed.select("path", "blob", F.xxhash64("path").alias("mark")), "versions")
    # One row stands for each content; its text is all that is read again.
    unseen = paths.groupBy("blob").agg(F.min("mark").alias("mark"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules_version") == RULES_VERSION), "blob", "left_anti")
    texts = (
        addressed.withColumn("mark", F.xxhash64("path"))
        .join(unseen.hint("shuffle_hash"), ["blob", "mark"], "left_semi").select("blob", "text")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py())] for text in batch.column(1)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["blob", "spans"])

    scanned = texts.mapInArrow(scan, f"blob string, spans {SPANS}")
    # Rows of one path with one content, however often repeated, are one scan.
    new = stored(scanned.dropDuplicates(["blob"]).select("blob", F.lit(RULES_VERSION).alias("rules_version"), "spans"), "ledger")
    known = new
    if ledger is not None:
        # Two runs at once may both have scanned a content.
        known = new.unionByName(ledger.where(F.col("rules_version") == RULES_VERSION).select(*new.columns)).dropDuplicates(["blob"])
    with_secrets = known.where(F.size("spans") > 0).select("blob", "spans")
    findings = paths.join(with_secrets, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )
    return findings, new


def ledger_path(spark: SparkSession) -> str:
    """Where the ledger lies that all runs of a session's shared folder use."""
    return f"{work_root(spark)}/secret-ledger"


def scan_with_ledger(versions: DataFrame, ledger_path: str) -> DataFrame:
    """The findings of ``scan_versions`` with a ledger that is kept at ``ledger_path`` and grows by what this run scans."""
    try:
        ledger = versions.sparkSession.read.schema(LEDGER).parquet(ledger_path)
    except AnalysisException:  # the first run
        ledger = None
    findings, new = scan_versions(versions, ledger)
    new.write.mode("append").parquet(ledger_path)
    return findings


def redact(text: F.Column, spans: F.Column, mark: str = "[secret]") -> F.Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are replaced once. Null if either is."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if t is None or s is None else _replaced(t, s, mark) for t, s in zip(texts, found)], dtype=object)

    return replace(text, F.transform(spans, lambda s: F.array(s["start"], s["end"])))


def _replaced(text: str, spans: Iterable[tuple[int, int]], mark: str) -> str:
    pieces, at = [], 0
    for start, end in spans:
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def without_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars`` (if there) brought in line.

    Null and empty texts stay as they are, repeated rows stay repeated. ``ledger_path`` is as for ``scan_with_ledger``.
    """
    findings = scan_with_ledger(docs.select(F.col("doc_id").alias("path"), "text"), ledger_path)
    found = findings.where(F.size("spans") > 0).select(F.col("blob").alias("_found_in"), F.col("spans").alias("_spans")).dropDuplicates(["_found_in"])
    # The rows travel as structs, so that no column of theirs meets one added here.
    own = docs.select(F.struct(*docs.columns).alias("_own"), F.sha2("text", 256).alias("_found_in"))
    joined = own.join(found.hint("shuffle_hash"), "_found_in", "left")
    none, text = F.col("_spans").isNull(), F.col("_own.text")
    cleaned = joined.withColumn("_text", F.when(none, text).otherwise(redact(F.when(~none, text), F.col("_spans"))))
    row = F.col("_own").withField("text", F.col("_text"))
    if "n_chars" in docs.columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(none, F.col("_own.n_chars")).otherwise(length))
    return cleaned.select(row.alias("_own")).select("_own.*")
