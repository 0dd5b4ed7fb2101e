"""Secrets in texts: strict patterns, and weak parts that only count together.

Strict patterns find assignments of passwords and tokens, access key ids and
long hexadecimal keys; these spans always stay. Much else looks like a part of a
credential: long words with letters and digits, account names, hosts. Such a part is reported
only where its counterpart stands within the same scope, a stretch of text
around it:

- a long mixed word beside an access key id, or beside a weak identifier
  and an endpoint (a host or URL);
- an identifier beside a strict secret, or beside a long mixed word and an
  endpoint.

Parts are joined by intervals: running over the parts of a document in both
directions, the furthest end and the nearest start of each kind tell what lies
within a part's scope, however long the parts are. No pairs are made, so a text
full of parts costs little more than its length.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table, ship_package, stored, unused
from shoplens.llm.spans import SPANS, base_columns, outside, with_added

KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
ASSIGN, ACCESS, HEX, SECRET, IDENTIFIER, ENDPOINT = range(6)

ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")

#: Words long enough for a generated key; those with letters and digits are weak parts.
LONG_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
NAMED_ACCOUNT = re.compile(r"(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@._-]{3,})",
                           re.IGNORECASE | re.ASCII)
HOST = re.compile(r"[a-z][a-z0-9+]*://[^\s\"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])")

#: Characters between a part and its counterpart at most, on either side.
SCOPE = 200


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans of the strict patterns: for each kind leftmost and without overlaps."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), ASSIGN, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), ACCESS, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), HEX, m.end()) for m in HEX_KEY.finditer(text)]
    return sorted(found)


def weak_parts(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Possible parts of credentials that no known span overlaps.

    No part overlaps another, so that none can be its own counterpart: what lies
    in a URL belongs to the endpoint, and a named account is no secret.
    """
    endpoints = [(m.start(), ENDPOINT, m.end()) for m in HOST.finditer(text)]
    named = NAMED_ACCOUNT.finditer(text) if "=" in text or ":" in text else ()
    accounts = outside([(m.start(1), IDENTIFIER, m.end(1)) for m in named], endpoints)
    words = [(m.start(), SECRET, m.end()) for m in LONG_WORD.finditer(text) if DIGIT.search(m[0]) and LETTER.search(m[0])]
    return outside([*endpoints, *accounts, *outside(words, sorted(endpoints + accounts))], known)


def scan(docs: DataFrame) -> DataFrame:
    """Strict spans and weak parts of every text (null: empty)."""
    def columns(batch: pa.RecordBatch) -> dict:
        base, weak = [], []
        for text in batch.column("text").to_pylist():
            known = strict_spans(text or "")
            base.append([{"start": s, "kind": k, "end": e} for s, k, e in known])
            weak.append([{"start": s, "kind": k, "end": e} for s, k, e in weak_parts(text or "", known)])
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "base": base, "weak": weak}

    return map_texts(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), columns,
                     f"doc_id bigint, text_hash bigint, base {SPANS}, weak {SPANS}")


def linked_parts(scanned: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts whose counterparts stand within their scope, one a row."""
    parts = scanned.where(F.size("weak") > 0).select("doc_id", "text_hash", F.inline(F.concat("base", "weak")))
    text = Window.partitionBy("doc_id", "text_hash")
    # Both frames grow row by row; one that shrinks would be computed anew for each row.
    up_to, down_to = (text.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                      for order in (F.asc("start"), F.desc("start")))

    def near(*kinds: int) -> Column:
        """Whether a part of these kinds ends or starts within the scope, or overlaps."""
        own = F.col("kind").isin(*kinds)
        before = F.max(F.when(own, F.col("end"))).over(up_to) >= F.col("start") - scope
        behind = F.min(F.when(own, F.col("start"))).over(down_to) <= F.col("end") + scope
        return F.coalesce(before, F.lit(False)) | F.coalesce(behind, F.lit(False))

    judged = parts.withColumns({"key_id": near(ACCESS), "strict_secret": near(ASSIGN, HEX), "secret": near(SECRET),
                                "identifier": near(IDENTIFIER), "endpoint": near(ENDPOINT)})
    return judged.where(
        (F.col("kind") == SECRET) & (F.col("key_id") | (F.col("identifier") & F.col("endpoint")))
        | (F.col("kind") == IDENTIFIER) & (F.col("strict_secret") | (F.col("secret") & F.col("endpoint")))
    ).select("doc_id", "text_hash", "start", "kind", "end")


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, base, spans`` of every document: strict spans, and those with linked parts."""
    scanned = stored(scan(docs), "credentials_scan")
    return with_added(scanned, linked_parts(scanned)).select("doc_id", "text_hash", "base", "spans")


def secrets_in(docs: DataFrame) -> DataFrame:
    """Secrets of every document.

    Columns: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the numbers
    of strict spans; ``base_sha256``, the digest of their text form; and
    ``spans``, the text form of all spans, linked parts included. A null text
    counts as empty.
    """
    return secret_spans(docs).select("doc_id", *base_columns(KINDS, 3))


def masked(text: str, spans: list[dict], mark: str) -> str:
    """The text with ``mark`` for each stretch that spans (in order) cover; spans that only touch are two stretches."""
    parts, end = [], 0
    for s in spans:
        if s["start"] >= end:
            parts += [text[end:s["start"]], mark]
        end = max(end, s["end"])
    return "".join([*parts, text[end:]])


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each stretch of secret text replaced by ``mark``.

    All columns and rows stay, whatever the columns are called; ``n_chars``,
    where there is one, counts the new text.
    """
    ship_package(docs.sparkSession)
    own_id, own_hash, own_spans = unused(docs, "id", "hash", "spans")
    spans = secret_spans(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash), F.array_sort("spans").alias(own_spans)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash))

    @F.arrow_udf("string")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([None if s is None else masked(t, s, mark) for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    changed = F.col(own_spans).isNotNull()
    # Only texts with secrets are handed to Python.
    out = docs.join(spans, same, "left").withColumn(
        "text", F.coalesce(clean(F.when(changed, F.col("text")), F.col(own_spans)), F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return out.select(*docs.columns)


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents; see :func:`secrets_in`."""
    return secrets_in(read_table(spark, folder, "documents"))
