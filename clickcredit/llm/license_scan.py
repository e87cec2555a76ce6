"""Find license wording in documents by matching marked-up templates.

A template is the wording of a notice. ``<<optional>> ... <<end>>`` may be left out
as a whole, and ``<<any m-n>>`` stands for m to n words of any kind (a holder's name,
a version). Everything else must be there word for word; case and punctuation don't
count. Templates are compiled into automata that read words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.bytetext import LOWER, PLAIN_WORD, Slice, prefix_hash, slices, span_hash, words
from clickcredit.sources.tables import read_table

# Names of licenses: (label, wording).
BASE_PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Notices: (label, template).
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-notice", "licensed under the gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version <<any 1-2>>"),
    ("cc-by-nc", "licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by nc <<optional>> license <<end>>"),
    ("cc-by-sa", "licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by sa <<optional>> license <<end>>"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of <<any 1-8>> and associated documentation files <<optional>> the software <<end>> to deal in the software without restriction"),
    ("isc-notice", "permission to use copy modify and or distribute <<any 1-8>> for any purpose with or without fee is hereby granted"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("released", "released under the <<any 1-3>> license"),
    ("reserved", "all rights reserved"),
)

_PART = re.compile(r"<<(optional|end|any (\d+)-(\d+))>>|(\w+)")


@dataclass
class Automaton:
    """States are numbers from 0. ``steps[s]`` has (word or None for any, next state);
    ``free[s]`` the states reached without reading a word."""

    label: str
    lead: tuple[str, ...]
    steps: list[list[tuple[bytes | None, int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: Iterator[bytes]) -> int:
        """Length in words of the longest accepted start of ``words``; 0 if none is."""
        accepted, last = 0, len(self.steps) - 1
        states = self.reach({0})
        for count, word in enumerate(words, 1):
            states = self.reach({after for s in states for expected, after in self.steps[s] if expected is None or expected == word})
            if not states:
                break
            if last in states:
                accepted = count
        return accepted


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template, which must begin with wording that is mandatory."""
    parts = list(_PART.finditer(template.lower()))
    lead = []
    for part in parts:
        if not part[4]:
            break
        lead.append(part[4])
    if not lead:
        raise ValueError(f"the template of {label} must begin with mandatory words")
    made = Automaton(label, tuple(lead), [[]], [[]])

    def state() -> int:
        made.steps.append([])
        made.free.append([])
        return len(made.steps) - 1

    now, opened = 0, []
    for part in parts:
        if part[4]:
            after = state()
            made.steps[now].append((part[4].encode(), after))
            now = after
        elif part[1] == "optional":
            opened.append(now)
        elif part[1] == "end":
            after = state()
            made.free[now].append(after)
            made.free[opened.pop()].append(after)
            now = after
        else:
            least, most = int(part[2]), int(part[3])
            chain = [now]
            for _ in range(most):
                after = state()
                made.steps[chain[-1]].append((None, after))
                chain.append(after)
            for early in chain[least:-1]:
                made.free[early].append(chain[-1])
            now = chain[-1]
    after = state()
    made.free[now].append(after)
    return made


def find_notices(part: Slice, automata: list[Automaton]) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
    """Word counts of a slice's texts, and the matches as (text, automaton, first word,
    length). Word hashes find where a template's opening words stand; the automaton
    then compares the words themselves."""
    lowered = LOWER[part.data]
    found = words(Slice(part.first, lowered, part.starts, part.ends), PLAIN_WORD)
    hashes = span_hash(prefix_hash(lowered), found.starts, found.ends)
    matches = []
    for number, automaton in enumerate(automata):
        lead = []
        for word in automaton.lead:
            data = np.frombuffer(word.encode(), dtype=np.uint8)
            lead.append(span_hash(prefix_hash(data), np.array([0]), np.array([len(data)]))[0])
        places = np.flatnonzero(hashes[: max(0, len(hashes) - len(lead) + 1)] == lead[0])
        for k in range(1, len(lead)):
            places = places[hashes[places + k] == lead[k]]
        for place in places.tolist():
            text = int(found.text[place])
            following = (lowered[found.starts[k] : found.ends[k]].tobytes() for k in range(place, int(found.first[text + 1])))
            if length := automaton.match(following):
                matches.append((text, number, place - int(found.first[text]), length))
    return np.diff(found.first), matches


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    phrases: tuple[tuple[str, str], ...] = BASE_PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
) -> DataFrame:
    """License names and notices in each whole text.

    Returns ``key``, ``n_words``, ``n_base`` (places of license names), ``first_word``
    and ``last_word`` (their smallest and largest first word, from 0), ``base_labels``
    and ``labels`` (distinct, sorted, comma-joined; the latter with the notices' too)
    and ``score``, the share of the text's words that are license wording.

    Texts are read one by one and nothing is shuffled. Null and empty texts have no
    words, empty labels, null places and score 0. Repeated rows are scanned each.
    """
    chosen = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [compile_template(*x) for x in (*phrases, *notices)]
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}
            for part in slices(batch.column("text")):
                counts, matches = find_notices(part, automata)
                by_text: dict[int, list[tuple[int, int, int]]] = {}
                for at, *match in matches:
                    by_text.setdefault(at, []).append(tuple(match))
                for at, count in enumerate(counts.tolist()):
                    own = by_text.get(at, ())
                    base = [m for m in own if m[0] < len(phrases)]
                    covered, end = 0, 0
                    for _, first, length in sorted(own, key=lambda m: m[1]):
                        covered += max(0, first + length - max(end, first))
                        end = max(end, first + length)
                    rows["n_words"].append(count)
                    rows["n_base"].append(len(base))
                    rows["first_word"].append(min((m[1] for m in base), default=None))
                    rows["last_word"].append(max((m[1] for m in base), default=None))
                    rows["base_labels"].append(",".join(sorted({automata[m[0]].label for m in base})))
                    rows["labels"].append(",".join(sorted({automata[m[0]].label for m in own})))
                    rows["score"].append(covered / count if count else 0.0)
            types = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
            columns = [pa.array(v, types.get(k, pa.int64())) for k, v in rows.items()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", *rows])

    found = chosen.mapInArrow(
        scan,
        f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
    return found.withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each text of ``documents`` names, and where."""
    return scan_licenses(read_table(spark, folder, "documents"))
