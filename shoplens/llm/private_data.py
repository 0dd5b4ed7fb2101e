"""Personal data in texts: strict patterns, and boosted trees for the formats they miss.

Strict patterns with checks (parts of addresses, check digits, lengths) find
e-mail and IP addresses, payment cards and international phone numbers. These
spans always stay. Generators with a high recall then propose overlapping spans
in looser formats: numbers without a country code or with unusual separators,
addresses spelled out with "at" and "dot". Where numbers stand side by side, each
run of digit groups that is short enough is proposed. Gradient-boosted trees
judge each proposal by its format and its surroundings; of accepted spans that
overlap the likeliest stays.

The trees are trained here. No labels are needed: the strict spans of all texts
are rewritten in place in looser formats (right answers) or as dates, measures
and reference numbers (wrong ones). Two thirds of the texts train the trees; on
the others the lowest threshold is set that keeps the wanted precision.
"""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table, stored
from shoplens.llm.spans import SPANS, base_columns, outside, with_added

SPANS_IN_ARROW = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end")]))
KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser formats: digits in groups, and addresses with marks or words for "@" and ".".
DIGITS = re.compile(r"[0-9]+")
BETWEEN_GROUPS = re.compile(r"[ ()./-]{1,3}")
#: Digits that a number of each kind has at least and at most.
LENGTHS = {CARD: (12, 19), PHONE: (7, 15)}
DOT = r" ?(?:[.,-]|\(dot\)|\[dot\]|\[\.\]|\(\.\)|(?<= )dot(?= )) ?"
LOOSE_IP = re.compile(rf"(?<![0-9])(?=([0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}})(?![0-9]))")
SPELLED_AT = re.compile(r" ?(?:\(at\)|\[at\]|@)(?= )|(?<! )(?:\(at\)|\[at\])| (?:\(at\)|\[at\]|at) ")
SPELLED_DOMAIN = re.compile(r" ?[A-Za-z0-9-]+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| dot )[A-Za-z0-9-]+)+")
CUES = re.compile(r"(?:tel|phone|call|fax|mobile|mail|contact|card|visa|account|number)\W*$", re.I)

PRECISION = 0.98


def passes_check_digit(digits: str) -> bool:
    """Luhn's rule for card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans of the strict patterns: for each kind leftmost and without overlaps."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        # The local part is the run of its characters up to the "@", so only "@" is searched for.
        start = at
        while start > done and LOCAL_PART.fullmatch(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, EMAIL, done))
        at = text.find("@", max(at + 1, done))
    for m in IP_ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), IP, m.end()))
    for m in CARD_NUMBER.finditer(text):
        digits = digits_of(m[0])
        if 14 <= len(digits) <= 19 and passes_check_digit(digits):
            found.append((m.start(), CARD, m.end()))
    for m in PHONE_NUMBER.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            found.append((m.start(), PHONE, m.end()))
    return sorted(found)


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """What the trees see of a proposed span: its format and its surroundings."""
    own, digits = text[start:end], digits_of(text[start:end])
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    near = text[max(0, start - 24):start]
    return [float(x) for x in (
        kind, len(own), len(digits) * (kind == PHONE), len(digits) * (kind == CARD), len(groups), groups[0], groups[-1], max(groups), min(groups),
        groups[len(groups) // 2], len(set(re.findall(r"[0-9]([^0-9]+)(?=[0-9])", own))),
        len(set(re.findall(r"[^0-9A-Za-z]", own))), own[0] == "+", own[0] == "(", "/" in own, "." in own, " " in own,
        bool(digits) and passes_check_digit(digits), start > 0 and text[start - 1].isalnum(),
        end < len(text) and text[end].isalnum(), bool(re.search(r"[0-9][./()-]+$", near)),
        bool(re.match(r"[./()-]+[0-9]", text[end:end + 4])), bool(CUES.search(near)), len(digits_of(near)),
        len(digits_of(text[end:end + 24])))]


def numbers(text: str) -> list[tuple[int, int, int]]:
    """Each run of neighbouring digit groups that has the length of a card or phone number."""
    found = []
    groups = [m.span() for m in DIGITS.finditer(text)]
    for i, (start, _) in enumerate(groups):
        first = start - (start > 0 and text[start - 1] in "+(")
        digits = 0
        for j in range(i, len(groups)):
            if j > i and not BETWEEN_GROUPS.fullmatch(text, groups[j - 1][1], groups[j][0]):
                break
            digits += groups[j][1] - groups[j][0]
            if digits > 19:
                break
            found += [(first, kind, groups[j][1]) for kind, (least, most) in LENGTHS.items() if least <= digits <= most]
    return found


def proposals(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans in looser formats that no known span overlaps; they may overlap each other."""
    found = numbers(text)
    found += [(m.start(1), IP, m.end(1)) for m in LOOSE_IP.finditer(text) if all(int(n) <= 255 for n in DIGITS.findall(m[1]))]
    if " at " in text or "at)" in text or "at]" in text or "@ " in text:
        for m in SPELLED_AT.finditer(text):
            start = m.start()
            while start and LOCAL_PART.fullmatch(text, start - 1, start):
                start -= 1
            domain = SPELLED_DOMAIN.match(text, m.end())
            if start < m.start() and domain:
                found.append((start, EMAIL, domain.end()))
    return outside(found, known)


def scan(docs: DataFrame) -> DataFrame:
    """Strict and proposed spans of every text (null: empty), with the proposals' features."""
    def columns(batch: pa.RecordBatch) -> dict:
        base, proposed = [], []
        for text in batch.column("text").to_pylist():
            known = strict_spans(text or "")
            base.append([{"start": s, "kind": k, "end": e} for s, k, e in known])
            proposed.append([{"start": s, "kind": k, "end": e, "features": features(text, s, k, e)}
                             for s, k, e in proposals(text or "", known)])
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "base": base, "proposed": proposed}

    return map_texts(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), columns,
                     f"doc_id bigint, text_hash bigint, base {SPANS}, proposed "
                     "array<struct<start:int,kind:int,end:int,features:array<double>>>")


def loosened(kind: int, own: str, draw: random.Random) -> tuple[int, str]:
    """A strict span in a looser format with its kind, or something else of that look with -1."""
    digits = digits_of(own)
    some = lambda n: "".join(draw.choices("0123456789", k=n))
    if kind == EMAIL:
        at, dot = draw.choice(((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", ".")))
        name, _, host = own.partition("@")
        return draw.choice(((EMAIL, name + at + host.replace(".", dot)), (-1, f"{name} at {host.split('.')[0]}.{some(2)}")))
    if kind == IP and draw.random() < 0.6:
        return IP, draw.choice((" . ", "[.]", "(.)", " dot ", " (dot) ", "[dot]", ", ", "-")).join(own.split("."))
    if kind == CARD and draw.random() < 0.6:
        mark = draw.choice((".", "/", "  ", " - ", " ", "-"))
        return CARD, mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == PHONE and draw.random() < 0.6:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return PHONE, draw.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"1-{a}-{b}-{c}"))
    date = f"20{some(2)}-0{draw.randrange(1, 10)}-{draw.randrange(10, 29)}"
    return -1, draw.choice((date, f"{date} {some(2)}:{some(2)}", some(7), some(8), some(12), f"{some(3)}.{some(6)}",
                            f"{some(2)}/{some(2)}/{some(4)}", f"{some(5)}-{some(4)}", f"{some(1)}.{some(2)}.{some(5)}"))


def rewritten(kind: int, own: str, draw: random.Random) -> tuple[list[tuple[int, int, int]], str]:
    """What a strict span is replaced by, and the right spans in that: often it has a neighbour."""
    right, text = [], ""
    for i in range(1 + (kind != EMAIL and draw.random() < 0.4)):
        became, new = loosened(kind, own, draw)
        text += " " * (i > 0)
        if became >= 0:
            right.append((len(text), became, len(text) + len(new)))
        text += new
    return right, text


def training_rows(docs: DataFrame) -> DataFrame:
    """Features and labels of proposals in texts whose strict spans were rewritten; texts without such spans have none."""
    def columns(batch: pa.RecordBatch) -> dict:
        rows: dict[str, list] = {k: [] for k in ("features", "label", "start", "kind", "end", "fold", "doc_id", "text_hash")}
        for text in batch.column("text").to_pylist():
            known = strict_spans(text or "")
            if not known:
                continue
            draw, parts, right, end, length = random.Random(len(text)), [], set(), 0, 0
            for start, kind, stop in known:
                if start < end:
                    continue
                there, new = rewritten(kind, text[start:stop], draw)
                parts += [text[end:start], new]
                length += start - end
                right.update((length + s, k, length + e) for s, k, e in there)
                length, end = length + len(new), stop
            changed = "".join([*parts, text[end:]])
            fold, encoded = draw.randrange(3), changed.encode("utf-8", "replace")
            for span in proposals(changed, strict_spans(changed)):
                for name, value in zip(rows, (
                        features(changed, *span), float(span in right), *span, fold, crc32(encoded), len(encoded))):
                    rows[name].append(value)
        return rows

    return map_texts(docs.select("text"), columns, "features array<double>, label double, start int, kind int, end int, fold int, "
                     "doc_id bigint, text_hash bigint")


def judge(docs: DataFrame, scanned: DataFrame) -> DataFrame | None:
    """The proposed spans that the trees accept; None if there is nothing to learn from."""
    rows = stored(training_rows(docs), "private_data_training").withColumn("vector", array_to_vector("features"))
    # Proposals that look the same count together: the trees are those of all rows, from far fewer.
    learned = rows.where("fold > 0").groupBy("features", "label").agg(F.count("*").cast("double").alias("weight"))
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=12, maxDepth=4, seed=1).fit(
        learned.withColumn("vector", array_to_vector("features")))
    likely = vector_to_array("probability")[1].alias("p")
    # What overlaps a likelier span isn't returned, so it doesn't count here either.
    span = ["doc_id", "text_hash", "start", "kind", "end"]
    tested = model.transform(rows.where("fold = 0")).select(*span, "label", likely).where("p >= 0.5")
    # At most a hundred steps for each kind.
    steps = (tested.join(likeliest(tested), span).select("kind", "label", F.floor(F.col("p") * 100).alias("step"))
             .groupBy("kind", "step").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect())
    accepted = F.lit(False)
    for kind in {s.kind for s in steps}:
        right = total = 0
        least = None
        for s in sorted((s for s in steps if s.kind == kind), key=lambda s: -s.step):
            right, total = right + s.right, total + s.all
            if right >= PRECISION * total:
                least = s.step / 100
        if least is not None:
            accepted |= (F.col("kind") == kind) & (F.col("p") >= max(least, 0.5))
    judged = model.transform(scanned.select("doc_id", "text_hash", F.inline("proposed"))
                             .withColumn("vector", array_to_vector("features")))
    return likeliest(judged.select("doc_id", "text_hash", "start", "kind", "end", likely).where(accepted))


def without_overlaps(spans: list[dict]) -> list[dict]:
    """The likeliest spans, longer ones first among equals, each without overlap with those before it."""
    starts: list[int] = []
    kept: list[dict] = []
    for s in sorted(spans, key=lambda s: (-s["p"], s["start"] - s["end"], s["start"], s["kind"])):
        at = bisect(starts, s["start"])
        if (at == 0 or kept[at - 1]["end"] <= s["start"]) and (at == len(kept) or s["end"] <= starts[at]):
            starts.insert(at, s["start"])
            kept.insert(at, s)
    return kept


def likeliest(accepted: DataFrame) -> DataFrame:
    """Of overlapping spans in a text (one a row, with the likelihood ``p``) the likeliest."""
    keys = ["doc_id", "text_hash"]
    texts = accepted.groupBy(*keys).agg(F.collect_set(F.struct("start", "kind", "end", "p")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[{k: s[k] for k in ("start", "kind", "end")} for s in without_overlaps(spans)]
                    for spans in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_pydict({k: batch.column(k) for k in keys} | {"spans": pa.array(kept, SPANS_IN_ARROW)})

    return texts.mapInArrow(run, f"doc_id bigint, text_hash bigint, spans {SPANS}").select(*keys, F.inline("spans"))


def private_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    numbers of strict spans; ``base_sha256``, the digest of their text form; and
    ``spans``, the text form of all spans, with those that the trees accepted.
    A null text counts as empty.
    """
    scanned = stored(scan(docs), "private_data_scan")
    added = judge(docs, scanned)
    full = scanned.withColumn("spans", F.col("base")) if added is None else with_added(scanned, added)
    return full.select("doc_id", *base_columns(KINDS, len(KINDS)))


def private_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents; see :func:`private_data`."""
    return private_data(read_table(spark, folder, "documents"))
