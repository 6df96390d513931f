"""License scans: fixed phrases and fuzzily matched short notices.

Texts are reduced to lower-case alphanumeric words. A notice may differ from its
wording by a few edits: cut into one piece more than it may have errors, at least
one piece must stand unchanged (pigeonhole), so exact search for the pieces finds
all candidate places, and bounded-error matching verifies the edits there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from silvertide.llm.text import per_text, spaced_words


@dataclass(frozen=True)
class Notice:
    """A license notice and how many of its characters may be edited."""
    label: str
    wording: str
    errors: int = 3


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license", 5),
    Notice("mit", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class FuzzySearch:
    """Finds one notice with up to ``errors`` edits (insertions, deletions or
    substitutions of characters) in spaced words."""

    def __init__(self, notice: Notice):
        self.wording = b" " + notice.wording.encode() + b" "
        self.errors = notice.errors
        cuts = [len(self.wording) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
        self.seeds = [(a, self.wording[a:b]) for a, b in zip(cuts, cuts[1:])]
        pattern = b"(?:%s){e<=%d}" % (regex.escape(self.wording, special_only=True), notice.errors)
        self.first, self.best = regex.compile(pattern), regex.compile(b"(?b)" + pattern)

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of matches, left to right without overlap."""
        reach = len(self.wording) + self.errors
        near = sorted({at - offset for offset, seed in self.seeds for at in _places(text, seed)})
        done = 0
        for i, start in enumerate(near):
            if i and start - near[i - 1] <= reach:
                continue  # belongs to the stretch that an earlier candidate opened
            last = i
            while last + 1 < len(near) and near[last + 1] - near[last] <= reach:
                last += 1
            end = near[last] + reach
            while match := self.first.search(text, max(done, start - self.errors), end):
                # The first match may be a poor one of its notice; the next notice is out of reach.
                match = self.best.search(text, match.start(), min(end, match.start() + reach + self.errors))
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                done = match.end() - 1  # the next notice may begin with the same blank


def _scanner(phrases: dict[str, str], notices: tuple[Notice, ...]):
    exact = [(b" " + phrase.encode() + b" ", label) for phrase, label in phrases.items()]
    fuzzy = [(notice.label, FuzzySearch(notice)) for notice in notices]

    def row(text: bytes | None) -> tuple:
        body = spaced_words(text)
        spans = [(at, at + len(part) - 1, label, 0, True, 1.0) for part, label in exact for at in _places(body, part)]
        for label, search in fuzzy:
            spans += [(a, b - 1, label, edits, False, 1 - edits / len(search.wording)) for a, b, edits in search.find(body)]
        found, word, at = [], 0, 0
        for start, end, label, edits, phrase, score in sorted(spans):
            word += body.count(b" ", at, start)
            at = start
            # A match may begin inside a word: its first word is then that one.
            first = word if body[start:start + 1] == b" " else max(0, word - 1)
            found.append({"first": first, "words": max(1, body.count(b" ", start, end)), "label": label,
                          "edits": edits, "phrase": phrase, "score": score})
        return max(0, body.count(b" ") - 1), found

    span = pa.struct([("first", pa.int64()), ("words", pa.int64()), ("label", pa.string()), ("edits", pa.int64()),
                      ("phrase", pa.bool_()), ("score", pa.float64())])
    return per_text(
        row, "struct<n_words:bigint,spans:array<struct<first:bigint,words:bigint,label:string,edits:bigint,"
             "phrase:boolean,score:double>>>", pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span))]))


def scan_licenses(documents: DataFrame, into: str = "licenses", phrases: dict[str, str] | None = None,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Adds a struct column ``into``: n_words, and spans with the place of each
    find (first word and number of words), its label, edits, whether it is an
    exact ``phrase``, and a score (1 for exact text).

    Null and empty texts have no words and no finds; all places count, overlapping
    phrases included; other columns are kept as they are.
    """
    return documents.withColumn(into, _scanner(PHRASES if phrases is None else phrases, notices)(F.col("text")))
