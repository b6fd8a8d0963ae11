"""License scan: exact phrases and notices that were copied with small errors.

A notice that occurs with at most ``e`` errors still holds one of ``e + 1`` pieces of it without any
error (pigeonhole). One pass with an Aho-Corasick automaton finds those pieces; only the text around
a piece is then matched by a regular expression with that many errors allowed, which verifies the
notice and gives its span.

Texts are compared as words: A-Z lower-cased, every run of other ASCII characters than letters and
digits is one space. Defined cases: null and empty texts have no words, no places and score 0;
columns other than ``doc_id`` and ``text`` are ignored; repeated rows are scanned each; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a license outright, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common short notices, found with small errors as well.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license version": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}

#: Words that tell licenses apart; an error in one of them would name another license.
NAMING_WORDS = {"apache", "mit", "gnu", "mozilla", "creative", "commons"}

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label:string,first_word:long,last_word:long,errors:int>>"


def word_table() -> bytes:
    keep = {*range(48, 58), *range(97, 123), *range(128, 256)}
    return bytes(b + 32 if 65 <= b <= 90 else b if b in keep else 32 for b in range(256))


def pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """The notice cut into ``errors + 1`` parts of about equal length, with their offsets."""
    edges = [round(i * len(notice) / (errors + 1)) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(edges, edges[1:])]


class Scanner:
    """Automaton and patterns for a set of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], error_share: float):
        import ahocorasick
        import regex

        self.phrases = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        self.table = word_table()
        self.notices, self.names = [], []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            errors = int(len(notice) * error_share)
            self.names.append(NAMING_WORDS & set(notice.split()))
            self.notices.append((label, len(notice), errors, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")))
            for offset, piece in pieces(notice, errors):
                seeds.setdefault(piece, []).append((k, offset))
        self.seeds = ahocorasick.Automaton()
        for piece, where in seeds.items():
            self.seeds.add_word(piece, (len(piece), where))
        self.seeds.make_automaton()

    def matches(self, k: int, text: str, low: int, high: int) -> Iterator:
        """All places of notice ``k`` between two positions: the best match, then those before and after it."""
        _, length, errors, pattern = self.notices[k]
        parts = [(low, high)]
        while parts:
            low, high = parts.pop()
            if high - low >= length - errors and (m := pattern.search(text, low, high)):
                yield m
                parts += [(low, m.start()), (m.end(), high)]

    def near_notices(self, text: str) -> list[tuple[str, int, int, int]]:
        """(label, first word, last word, errors) of every notice found with allowed errors."""
        regions: dict[int, list[list[int]]] = {}
        for end, (size, where) in self.seeds.iter(text):
            for k, offset in where:
                _, length, errors, _ = self.notices[k]
                at = end + 1 - size - offset
                low, high = max(0, at - errors), at + length + errors
                known = regions.setdefault(k, [])
                if known and low <= known[-1][1]:
                    known[-1][1] = max(high, known[-1][1])
                else:
                    known.append([low, high])
        found = []
        for k, spans in regions.items():
            label = self.notices[k][0]
            for low, high in spans:
                for m in self.matches(k, text, low, min(high, len(text))):
                    if not self.names[k] <= set(m.group().split()):
                        continue
                    first = text.count(" ", 0, m.start() + 1) - 1
                    found.append((label, first, first + m.group().strip().count(" "), sum(m.fuzzy_counts)))
        return found

    def scan(self, text: str) -> tuple:
        norm = b" " + b" ".join(text.encode("utf-8", "replace").translate(self.table).split()) + b" "
        n_words = max(0, norm.count(b" ") - 1) if len(norm) > 2 else 0
        starts, base = [], set()
        for phrase, label in self.phrases:
            at = norm.find(phrase)
            while at >= 0:
                starts.append(norm.count(b" ", 0, at))
                base.add(label)
                at = norm.find(phrase, at + 1)
        found = self.near_notices(norm.decode("utf-8", "replace"))
        labels = base | {f[0] for f in found}
        score = 1.0 if base else max((1.0 - f[3] / 20 for f in found), default=0.0)
        return (
            n_words, len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), max(0.0, score),
            [{"label": a, "first_word": b, "last_word": c, "errors": e} for a, b, c, e in sorted(found, key=lambda f: f[1:])],
        )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, error_share: float = 0.08) -> DataFrame:
    """One row per document: its word count, places and labels of the exact phrases, all labels
    with those of notices found with up to ``error_share`` errors per character, the notices' spans
    in words, and a score (1: named outright, less with each error, 0: nothing found)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices, error_share)
        for batch in batches:
            rows = [scanner.scan(t.as_py() or "") for t in batch.column("text")]
            columns = list(zip(*rows)) if rows else [[]] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())]))]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
