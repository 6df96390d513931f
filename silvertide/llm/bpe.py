"""BPE encoding and decoding with a public tokenizer file.

Texts are cut at white space, and each distinct piece is encoded once. Pieces are
merged many at a time: the symbols of all their words lie in one flat array, and a
round looks up every adjacent pair by binary search among the sorted pair keys and
joins, in each word, the pairs of the lowest rank.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer

_LATIN = re.compile("[^\u0250-\U0010ffff]*").fullmatch
#: How the tokenizer cuts lower-cased text below U+0250; there, the six characters named are numbers without being digits.
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+|[\d\xb2\xb3\xb9\xbc-\xbe]|[\W_]+").findall
_NEVER = np.iinfo(np.int64).max
_KNOWN = 120_000  # distinct pieces a worker remembers before it starts anew
_CHARACTERS = 1 << 19  # length of the texts encoded at a time, beyond which no further text is added


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if
    it is printable, else the next free one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after the other: counts[i] of them from starts[index[i]]."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts[index] - (ends - counts), counts)]


class WordBpe:
    """Encoder for tokenizer files whose pre-tokenizer drops white space and whose
    model is a BPE over byte symbols without an unknown token."""

    def __init__(self, definition: str):
        spec, self.definition = json.loads(definition), definition
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        if model["type"] != "BPE" or spec["decoder"]:
            raise ValueError("not a BPE tokenizer without decoder")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, joined = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order, joined[order]
        self.symbols, self.last_symbols = (
            np.array([vocab[c + end] for c in _byte_characters()], np.int64) for end in ("", suffix))
        self.added = added
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        names = {i: t for t, i in (vocab | added).items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.forget()

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids per word."""
        sizes = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.symbols[codes], np.cumsum(sizes)
        symbols[ends - 1] = self.last_symbols[codes[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(found, self.ranks[at], _NEVER), _NEVER)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(first, len(owner)))
            lowest = np.minimum.reduceat(rank, first)
            active = np.repeat(lowest < _NEVER, lengths)
            done.append((owner[~active], symbols[~active]))
            chosen = active & (rank == np.repeat(lowest, lengths))
            # In a run such as a-a-a the pairs overlap: take every other one, from the left.
            place = np.arange(len(chosen))
            since = place - np.maximum.accumulate(np.where(chosen, -1, place))
            chosen &= since % 2 == 1
            hits = np.flatnonzero(chosen)
            symbols = symbols.copy()
            symbols[hits] = self.joined[at[hits]]
            active[hits + 1] = False
            symbols, owner = symbols[active], owner[active]
        owners, ids = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*done) if done else ((), ())))
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))

    @cached_property
    def rules(self) -> Tokenizer:
        """The library's own normalizer and pre-tokenizer, loaded for texts beyond Latin alone."""
        return Tokenizer.from_str(self.definition)

    def words(self, part: str) -> list[bytes]:
        """What the tokenizer's normalizer and pre-tokenizer make of a text."""
        if _LATIN(part):
            return [word.encode() for word in _LATIN_WORDS(part.lower())]
        part = self.rules.normalizer.normalize_str(part)
        return [part[a:b].encode() for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(part)]

    def learn(self, pieces: list[str]) -> None:
        """Encodes new pieces (texts without white space) and remembers them."""
        index: dict[bytes | int, int] = {}
        parts, per_piece = [], []
        for piece in pieces:
            before = len(parts)
            for part in self.special.split(piece) if self.special and "<" in piece else (piece,):
                found = (self.added[part],) if part in self.added else self.words(part)
                parts += [index.setdefault(word, len(index)) for word in found]
            per_piece.append(len(parts) - before)
        # Special tokens stand in the index as their ids.
        ids, counts = self.merge([w for w in index if isinstance(w, bytes)])
        for at, word in enumerate(index):
            if isinstance(word, int):
                ids, counts = np.insert(ids, counts[:at].sum(), word), np.insert(counts, at, 1)
        used = np.array(parts, np.int64)
        starts, counts = np.cumsum(counts) - counts, counts[used]
        ids = _gather(ids, starts, counts, used)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(per_piece)))]
        self.known.update(zip(pieces, range(len(self.starts), len(self.starts) + len(pieces))))
        self.starts = np.concatenate((self.starts, len(self.ids) + ends[:-1]))
        self.counts = np.concatenate((self.counts, np.diff(ends)))
        self.ids = np.concatenate((self.ids, ids.astype("<u4")))

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (unsigned 32-bit) of all texts in one array, and where each
        text's ids end."""
        if len(self.known) > _KNOWN:
            self.forget()
        pieces = [_pieces(text) for text in texts]
        new = list(set().union(*pieces) - self.known.keys())
        if new:
            self.learn(new)
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64)
        ends = np.concatenate(([0], np.cumsum(self.counts[index])))
        return (_gather(self.ids, self.starts, self.counts[index], index),
                ends[np.cumsum([len(p) for p in pieces], dtype=np.int64)])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, one blank between them, as a tokenizer without a
        decoder gives them back."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_SEPARATORS = regex.compile("[\x1c-\x1f]")  # str.split() takes these for white space, Unicode does not


def _pieces(text: str) -> list[str]:
    return text.split() if not _SEPARATORS.search(text) else [p for p in regex.split(r"\p{White_Space}+", text) if p]


def _portions(batch: pa.Array) -> Iterator[list[str]]:
    texts, size = [], 0
    for text in batch:
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= _CHARACTERS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordBpe:
    """One encoder per Python worker, whose memory of known pieces serves all its tasks."""
    return WordBpe(definition)


def word_bpe(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Array of token ids; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _encoder(definition)
        for texts in chain.from_iterable(map(_portions, batches)):
            ids, ends = bpe.encode(texts)
            yield pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), ids.view(np.int32))
        pa.default_memory_pool().release_unused()  # the worker lives on, idle or for other tasks

    return apply(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of an array of token ids; null has the empty text."""
    @F.arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _encoder(definition)
        for batch in batches:
            yield pa.array([bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch], pa.string())

    return apply(ids)


def round_trip(text: Column, definition: str) -> Column:
    """Encodes and decodes a text and returns a struct: n_tokens, ids_sha256 (of the
    ids as little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded
    text in UTF-8), both as lower-case hex digits. Null counts as empty."""
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _encoder(definition)
        for texts in chain.from_iterable(map(_portions, batches)):
            coded = np.split(*bpe.encode(texts))[:-1]
            yield pa.StructArray.from_arrays([
                pa.array([len(ids) for ids in coded], pa.int64()),
                pa.array([sha256(ids).hexdigest() for ids in coded], pa.string()),
                pa.array([sha256(bpe.decode(ids).encode()).hexdigest() for ids in coded], pa.string())], names)

    return apply(text)
