"""License scans: known phrases, and license wording matched against templates with marks.

Phrases such as "MIT license" are found wherever their words stand in a row.
Beyond them, each license template is compiled into an automaton over words:
mandatory words must follow each other exactly, optional regions may be passed
over, and replaceable regions take some words of any kind. The automaton runs
from each place where a template's opening words stand, and reads no more words
than the template can have, so long texts cost no more than their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table
from shoplens.llm.license_templates import TEMPLATES
from shoplens.llm.terms import terms_of

#: Phrases that name a license, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MARK = re.compile(r"<<(.*?)>>")
PLACES = "array<struct<start:int,size:int,label:string>>"


class TemplateAutomaton:
    """The words of one template as states in a row, some of which may be skipped."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # None: any word
        skips: dict[int, list[int]] = {}
        open_regions: list[int] = []
        parts = MARK.split(template)
        self.opening = b" ".join(terms_of(parts[0].encode()))
        for i, part in enumerate(parts):
            if i % 2 == 0:
                self.words += terms_of(part.encode())
            elif part == "optional":
                open_regions.append(len(self.words))
            elif part == "end":
                skips.setdefault(open_regions.pop(), []).append(len(self.words))
            else:
                least, most = map(int, part.removeprefix("words ").split("-"))
                end = len(self.words) + most
                for state in range(len(self.words) + least, end):
                    skips.setdefault(state, []).append(end)
                self.words += [None] * most
        if not self.opening or open_regions:
            raise ValueError(f"a template starts with words and closes its regions: {template[:60]!r}")
        self.accept = len(self.words)
        self.reached: list[set[int]] = [{self.accept}]
        for state in reversed(range(self.accept)):
            self.reached.insert(0, {state}.union(*(self.reached[s - state - 1] for s in skips.get(state, []))))

    def end_of(self, words: list[bytes], start: int) -> int | None:
        """Where the longest text that the template accepts from ``start`` on ends, if there is one."""
        active, end = self.reached[0], None
        for at in range(start, min(len(words), start + self.accept)):
            active = {s for state in active if state < self.accept and self.words[state] in (None, words[at])
                      for s in self.reached[state + 1]}
            if not active:
                break
            if self.accept in active:
                end = at + 1
        return end


@lru_cache(maxsize=4)
def automata(templates: tuple[tuple[str, str], ...]) -> dict[str, TemplateAutomaton]:
    return {label: TemplateAutomaton(text) for label, text in templates}


def places_of(spaced: bytes, phrase: bytes) -> Iterator[int]:
    """The numbers of the words at which a phrase starts, overlaps included.

    ``spaced`` holds a text's words with one space before and behind each.
    """
    word, counted, at = 0, 0, spaced.find(b" " + phrase + b" ")
    while at >= 0:
        word += spaced.count(b" ", counted, at)
        counted = at
        yield word
        at = spaced.find(b" " + phrase + b" ", at + 1)


def phrase_places(spaced: bytes, phrases: Mapping[str, str]) -> list[tuple[int, int, str]]:
    return sorted((word, phrase.count(" ") + 1, label) for phrase, label in phrases.items()
                  for word in places_of(spaced, phrase.encode()))


def template_places(words: list[bytes], spaced: bytes, known: Mapping[str, TemplateAutomaton]) -> list[tuple[int, int, str]]:
    """Where templates match: for each template leftmost, longest and without overlaps."""
    found = []
    for label, automaton in known.items():
        done = 0
        for start in places_of(spaced, automaton.opening):
            end = automaton.end_of(words, start) if start >= done else None
            if end:
                found.append((start, end - start, label))
                done = end
    return sorted(found)


def covered(places: list[tuple[int, int, str]]) -> int:
    """How many words lie in at least one place."""
    total = done = 0
    for start, size, _ in sorted(places):
        total += max(0, start + size - max(done, start))
        done = max(done, start + size)
    return total


def license_places(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """License wording in every text.

    Columns: ``doc_id``; ``n_words``; ``named``, the places of ``phrases``, and
    ``matched``, those of ``templates``, each with its first word (from 0), its
    number of words and its label; and ``covered``, the number of words in at
    least one place. A null or empty text has no words and no places.
    """
    given = tuple(templates.items())

    def columns(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("n_words", "named", "matched", "covered")}
        for text in batch.column("text").to_pylist():
            words = terms_of(text)
            spaced = b" " + b" ".join(words) + b" "
            named = phrase_places(spaced, phrases)
            matched = template_places(words, spaced, automata(given))
            for name, value in zip(out, (len(words), named, matched, covered(named + matched))):
                out[name].append([dict(zip(("start", "size", "label"), p)) for p in value] if isinstance(value, list) else value)
        return {"doc_id": batch.column("doc_id")} | out

    return map_texts(docs.select("doc_id", F.col("text").cast("binary").alias("text")), columns,
                     f"doc_id bigint, n_words bigint, named {PLACES}, matched {PLACES}, covered bigint")


def licenses_in(docs: DataFrame) -> DataFrame:
    """Licenses of every document.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the number of places that name
    a license; ``first_word`` and ``last_word``, where the first and the last of
    them start, null if there is none; ``base_labels``, their labels; ``labels``,
    also with those of matched templates, each label once and in order; and
    ``score``, the share of the text's words that is license wording.
    """
    def labels(*places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(p, lambda x: x["label"]) for p in places)))), ",")

    named = F.col("named")
    return license_places(docs).select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.get(named, 0)["start"].cast("bigint").alias("first_word"),
        F.try_element_at(named, F.lit(-1))["start"].cast("bigint").alias("last_word"),
        labels(named).alias("base_labels"), labels(named, F.col("matched")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"))


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in all documents; see :func:`licenses_in`."""
    return licenses_in(read_table(spark, folder, "documents"))
