r"""Secret scan: credentials that texts assign to names, and keys known by their form.

Three forms are always reported: a value assigned to a credential word (``assign``),
access key ids (``access``) and long hexadecimal strings (``hex``). Beyond them, source
code and configuration is read as pairs of a name and a literal::

    db_pwd = "kR7vGpQ2"            conn["auth-token"]: 'kR7vGpQ2'       --passphrase kR7vGpQ2
    <clientSecret>kR7vGpQ2</...    <add key="smtpPwd" value="kR7v..."/>  pin: str = "kR7vGpQ2"

Assignments between names are followed (``seed = "kR7vGpQ2"; session_pwd = seed``), so a
literal counts for every name that it reaches. Its score is the sensitivity of the most
telling name, times how little the literal looks like a word or a placeholder; literals
that score at least ``LEAST_SCORE`` are reported as ``literal``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from silvertide.llm.text import per_text

KINDS = ("assign", "access", "hex", "literal")
LEAST_SCORE = 0.5

# Form, group whose length counts, and least length of each kind that is known by its form.
_FORMS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}

# How telling the words of a name are, alone or as neighbours, from 0 to 1.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pass": 0.8, "secret": 1.0, "credential": 1.0,
    "credentials": 1.0, "token": 0.9, "apikey": 1.0, "auth": 0.7, "pin": 0.6, "bearer": 0.9, "signature": 0.6, "salt": 0.6,
    "private key": 1.0, "access key": 1.0, "api key": 1.0, "signing key": 1.0, "encryption key": 1.0, "account key": 1.0,
}
# Last words of names that speak about a credential but don't hold it.
_ABOUT = {"url", "uri", "path", "file", "name", "id", "type", "length", "len", "size", "count", "min", "max", "hint", "label", "field",
          "expiry", "expires", "policy", "endpoint", "header", "prompt", "limit", "ttl"}
_PLACEHOLDER = re.compile(r"(?ai)^(?:[<$%{\[].*|(?:your|my|change|example|sample|dummy|test|todo|none|null|true|false|undefined|redacted)\b.*|"
                          r"changeme|(.)\1*)$", re.S)

_STRING = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
_BARE = r"""[^\s"'`,;(){}\[\]<>&]++"""
_PAIR = re.compile(rf"""
    (?<![\w.-]) -{{0,2}}+ (?P<name>[A-Za-z_][\w.-]*+) ["'\]]*+ [ \t]*+
    (?: : [ \t]*+ [A-Za-z_][\w.]*+ [ \t]*+ (?==[^=]) )?+  # a type between name and value
    (?: := | => | =(?!=) | :(?!:|//) ) [ \t]*+
    (?P<value>{_STRING}|{_BARE})
""", re.X | re.A)
_FLAG = re.compile(rf"""(?<![\w-])--(?P<name>[A-Za-z][\w-]*+)[ \t]++(?P<value>{_STRING}|{_BARE})""", re.A)
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)>(?P<value>[^<>\n]++)</", re.A)
_ATTRIBUTES = re.compile(rf"""(?<![\w-])(?:key|name)[ ]*+=[ ]*+["'](?P<name>[\w.:-]++)["'][ ]++value[ ]*+=[ ]*+(?P<value>{_STRING})""", re.A)
_REFERENCE = re.compile(r"[A-Za-z_$][\w.]*+", re.A)
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""
    kind: str
    start: int
    end: int
    name: str | None
    score: float


@lru_cache(10_000)
def name_score(name: str) -> float:
    """How likely a variable or setting of this name holds a credential."""
    words = [w.lower() for w in _WORD.findall(name)]
    if not words:
        return 0.0
    terms = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    score = max(_SENSITIVE.get(t, 0.0) for t in terms)
    return score * 0.3 if words[-1] in _ABOUT else score


def literal_score(literal: str, quoted: bool) -> float:
    """How little a literal looks like a word or a placeholder."""
    if len(literal) < 6 or any(c.isspace() for c in literal) or _PLACEHOLDER.match(literal):
        return 0.0
    classes = sum(map(bool, (re.search("[a-z]", literal), re.search("[A-Z]", literal), re.search("[0-9]", literal),
                             re.search("[^A-Za-z0-9]", literal))))
    variety = min(1.0, len(set(literal)) / 8)
    return variety * ((0.6, 0.85, 1.0, 1.0) if quoted else (0.0, 0.7, 1.0, 1.0))[max(0, classes - 1)]


def _literals(text: str) -> list[Span]:
    """Literals that reach a telling name, with the name and their score."""
    literals: dict[tuple[int, int], tuple[str, float]] = {}
    flows: dict[str, set[str]] = defaultdict(set)  # name -> names it is assigned from
    for form in (_PAIR, _FLAG, _ELEMENT, _ATTRIBUTES):
        for pair in form.finditer(text):
            name, (start, end) = pair["name"], pair.span("value")
            quoted = form is _ELEMENT or text[start] in "\"'"
            if quoted and form is not _ELEMENT:
                start, end = start + 1, end - 1
            strength = literal_score(text[start:end], quoted)
            if strength > 0:
                known = literals.get((start, end))
                if known is None or name_score(name) > name_score(known[0]):
                    literals[start, end] = name, strength
            if not quoted and _REFERENCE.fullmatch(text, start, end):
                flows[name].add(text[start:end])
    if not literals:
        return []
    # Names pass their sensitivity on to what they are assigned from, the most telling first.
    reached: dict[str, str] = {}
    for target in sorted(flows, key=name_score, reverse=True):
        if name_score(target) < LEAST_SCORE:
            break
        ahead = [target]
        while ahead:
            for source in flows.get(ahead.pop(), ()):
                if source not in reached:
                    reached[source] = target
                    ahead.append(source)
    found = []
    for (start, end), (name, strength) in literals.items():
        telling = max(name, reached.get(name, name), key=name_score)
        score = name_score(telling) * strength
        if score >= LEAST_SCORE:
            found.append(Span("literal", start, end, telling, score))
    return found


def find_secrets(text: str) -> list[Span]:
    """All spans of one text, by start, then in the order of ``KINDS``."""
    spans = []
    for kind, (form, group, least) in _FORMS.items():
        for match in form.finditer(text):
            if len(match[group]) >= least:
                spans.append(Span(kind, *match.span(), match[1] if kind == "assign" else None, 1.0))
    covered = sorted((s.start, s.end) for s in spans)
    position = 0
    for span in sorted(_literals(text), key=lambda s: s.start):
        while position < len(covered) and covered[position][1] <= span.start:
            position += 1
        if position == len(covered) or covered[position][0] >= span.end:
            spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])


def _row(text: bytes | None) -> tuple:
    return ([s._asdict() for s in find_secrets((text or b"").decode("utf-8", "replace"))],)


def secrets_of(text: Column | str) -> Column:
    """The spans of a text column, as an array of structs."""
    scan = per_text(_row, "spans array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>",
                    pa.struct([("spans", pa.list_(_SPAN))]))
    return scan(text).spans


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``secrets`` (replaced if there is one): an array of
    kind, start, end, name and score.

    A null or empty text has none; repeated rows are scanned alike; an empty table
    stays empty. Texts are read whole, in time that grows with their length.
    """
    return documents.withColumn("secrets", secrets_of(text))
