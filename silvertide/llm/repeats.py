"""Removal of text that stands earlier in the corpus, down to single bytes.

Suffixes are sorted by a distributed merge sort that compares no known prefix
twice. Each task sorts the suffixes of its texts into runs and front-codes them
(a suffix is stored as the length it shares with the one before, and the rest).
Runs are exchanged, and a loser tree that carries common-prefix lengths merges
them. Suffixes with a common start are then neighbours, and the lengths tell which
``LENGTH``-byte strings are equal.

Only some suffixes are needed. A string of LENGTH bytes is represented by its
anchor, the place of the ``GRAM`` bytes inside it that have the smallest hash: equal
strings have equal anchors, and neighbouring strings mostly share one. A sorted
entry is the text from the anchor on, followed by the text before it, as far as
strings with this anchor reach (the rest is blank), and ends with that reach.

A passage may stand in any share of the corpus. Of equal entries only the earliest is
compared with others: all strings of a later one are known to be repeated. A run thus
holds an entry once, however often its texts do. Common phrases that are shorter than
LENGTH have ever new text around them, so they are anchors only of strings that hold
nothing rarer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from silvertide.llm.state import set_aside

LENGTH = 100
GRAM = 12
_BEFORE = LENGTH - GRAM  # bytes that may stand between a string's start and its anchor
_WIDTH = LENGTH + _BEFORE + 2
_PLACE_BITS = 24  # of a place in a slice
_RUN = 8 << 20  # bytes of text whose suffixes are sorted together
_SLICE = 256 << 10  # bytes hashed at a time, in several arrays with eight bytes for each
_TEXTS = 500  # texts handed back at a time
_CLASSES = 30_000  # merged entries compared at a time, at least
_PART = 20 << 20  # bytes of text for a merge task, at most on average
_SAMPLE = 0.01  # of the documents, to find common anchors
_COMMON = 100  # times that a common anchor stands in the sample, at least
_MOST_COMMON = 1 << 14  # common anchors, at most
_COMMON_BITS = 20  # of a hash, that tell common anchors


# --- anchors ---------------------------------------------------------------------------

def _hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes at each place, in the upper bits of 64."""
    n = len(text) - GRAM + 1
    low, high = (np.ndarray(n, "<u8", text, offset, (1,)) for offset in (0, GRAM - 8))
    mixed = (low ^ (low >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= high + (mixed >> np.uint64(32))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def common_table(hashes: list[int]) -> np.ndarray:
    """Which upper bits of a hash belong to common anchors, given as signed hashes."""
    table = np.zeros(1 << _COMMON_BITS, np.uint64)
    table[np.array(hashes, np.int64).view(np.uint64) >> np.uint64(64 - _COMMON_BITS)] = 1 << 63
    return table


def anchors(text: np.ndarray, ends: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all LENGTH-byte strings in texts laid end to end: place, hash, and
    the first and last start of the strings that each stands for. What the table
    ``common`` marks comes after everything else."""
    if len(text) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    bits = np.uint64(_PLACE_BITS)
    places = np.arange(len(text) - GRAM + 1, dtype=np.uint64)
    least = _hashes(text)
    least = (least >> np.uint64(1)) | common[least >> np.uint64(64 - _COMMON_BITS)]
    least = (least >> bits << bits) | places  # ties go to the leftmost place
    width = 1
    while 2 * width <= _BEFORE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width <= _BEFORE:
        least = np.minimum(least[:width - _BEFORE - 1], least[_BEFORE + 1 - width:])
    whole = np.zeros(len(text) + 1, np.int32)  # strings that run over a text's end do not count
    bounds = np.concatenate(([0], ends))
    starts, stops = bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1)
    np.add.at(whole, starts, 1)
    np.add.at(whole, stops, -1)
    starts = np.flatnonzero(np.cumsum(whole)[:len(least)] > 0)
    least = least[starts]
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (np.diff(starts) > 1))))
    last = np.append(new[1:], len(starts)) - 1
    at = (least[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at, _hashes(text)[at], starts[new], starts[last]


# --- sorted runs -----------------------------------------------------------------------

def _shared(entries: np.ndarray) -> np.ndarray:
    """Length of the prefix that each entry shares with the one before."""
    differs = np.ones((len(entries), entries.shape[1] + 1), bool)
    differs[1:, :-1] = entries[1:] != entries[:-1]
    shared = differs.argmax(axis=1)
    shared[:1] = 0
    return shared


def _order(entries: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(entries).view(f"S{entries.shape[1]}").ravel())


def _entries(text: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    padded = np.concatenate((np.zeros(_BEFORE, np.uint8), text, np.zeros(LENGTH, np.uint8)))
    around = np.lib.stride_tricks.sliding_window_view(padded, _BEFORE + LENGTH)[at]
    column = np.arange(-_BEFORE, LENGTH)
    around *= (column >= (first - at)[:, None]) & (column < (last - at)[:, None] + LENGTH)
    reach = np.stack((at - first, at - last), axis=1).astype(np.uint8)
    return np.concatenate((around[:, _BEFORE:], around[:, :_BEFORE][:, ::-1], reach), axis=1)


def _pack(**arrays: np.ndarray) -> bytes:
    table = pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.large_binary()) for k, v in arrays.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_batch(table)
    return zstandard.ZstdCompressor(level=6).compress(sink.getvalue().to_pybytes())


def _unpack(data: bytes, **kinds: str) -> dict[str, np.ndarray]:
    table = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(data)).read_next_batch()
    return {k: np.frombuffer(table.column(k)[0].as_buffer(), kind) for k, kind in kinds.items()}


_RUN_KINDS = {"shared": "u1", "rest": "u1", "doc": "<u4", "at": "<i8", "ids": "<i8", "digests": "<i4"}


_SPAN_KINDS = {"span_id": "<i8", "span_digest": "<i4", "start": "<i8", "end": "<i8"}


def _earliest(place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of sorted entries that hold the earliest place of each distinct entry (one
    row each), and rows with a later place."""
    new = shared < _WIDTH
    entry = np.cumsum(new) - 1
    later = place > np.minimum.reduceat(place, np.flatnonzero(new))[entry]
    first = np.flatnonzero(~later)
    return first[np.diff(entry[first], prepend=-1) > 0], np.flatnonzero(later)


def _sorted_runs(texts: list[tuple[int, int, int, bytes]], parts: int,
                 common: np.ndarray) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """(part, front-coded run, None) for each part that suffixes of ``texts`` belong to,
    and (any part, None, spans) with the spans of entries that stand earlier in
    ``texts``; these are (id, digest, offset in the document, bytes)."""
    texts.sort(key=lambda t: t[:3])
    found, slices, slice_, size, begin = [], [], [], 0, 0
    for n, (_, _, _, body) in enumerate(texts):
        slice_.append(body)
        size += len(body)
        if size >= _SLICE or n + 1 == len(texts):
            text = np.frombuffer(b"".join(slice_), np.uint8)
            ends = np.cumsum([len(b) for b in slice_])
            at, hashes, first, last = anchors(text, ends, common)
            if len(at):
                doc = np.searchsorted(ends, at, "right")
                found.append((hashes, begin + doc, at - np.concatenate(([0], ends))[doc]))
                slices.append((text, at, first, last))
            slice_, size, begin = [], 0, n + 1
    if not found:
        return
    hashes, doc, at = (np.concatenate(x) for x in zip(*found))
    entries, filled = np.empty((len(at), _WIDTH), np.uint8), 0
    for places in slices:
        entries[filled:filled + len(places[1])] = _entries(*places)
        filled += len(places[1])
    del found, slices, text, places
    part = ((hashes >> np.uint64(8)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)) % np.uint64(parts)
    order = _order(entries)
    order = order[np.argsort(part[order].astype(np.int32), kind="stable")]
    part = part[order]
    ids, digests, offsets = (np.array(x, kind) for x, kind in zip(zip(*(t[:3] for t in texts)), ("<i8", "<i4", "<i8")))
    at += offsets[doc]
    document = np.cumsum((np.diff(ids, prepend=ids[0]) != 0) | (np.diff(digests, prepend=digests[0]) != 0))
    place = (document[doc] << 40) + at  # a repeated table row is the same place
    copies = []
    bounds = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
    for a, b in zip(bounds, bounds[1:]):
        rows = order[a:b]
        shared = _shared(entries[rows])
        first, later = _earliest(place[rows], shared)
        copies.append(rows[later])
        rows, shared = rows[first], shared[shared < _WIDTH]
        rest = entries[rows][np.arange(_WIDTH) >= shared[:, None]]
        used, short = np.unique(doc[rows], return_inverse=True)
        yield int(part[a]), _pack(
            shared=shared.astype(np.uint8), rest=rest, doc=short.astype("<u4"), at=at[rows],
            ids=ids[used], digests=digests[used]), None
    rows = np.sort(np.concatenate(copies))
    if len(rows):
        before, after = entries[rows, -2:].T.astype(np.int64)
        yield int(place[rows].sum() % parts), None, _pack(
            span_id=ids[doc[rows]], span_digest=digests[doc[rows]], start=at[rows] - before, end=at[rows] - after + LENGTH)


# --- merging ---------------------------------------------------------------------------

def _strings(shared: np.ndarray, rest: np.ndarray) -> Iterator[tuple[bytes, int]]:
    body, entry, at = memoryview(rest), b"", 0
    for n in shared.tolist():
        end = at + _WIDTH - n
        entry = entry[:n] + body[at:end]
        at = end
        yield entry, n


def _mismatch(a: bytes, b: bytes, start: int) -> int:
    """First place from ``start`` on where two entries differ, or their length."""
    end = start + 12
    if a[start:end] != b[start:end]:
        while a[start] == b[start]:
            start += 1
        return start
    differing = int.from_bytes(a[end:]) ^ int.from_bytes(b[end:])
    return _WIDTH - (differing.bit_length() + 7) // 8


def merge(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merges sorted runs of (entry, length shared with the one before) into (run,
    entry, length shared with the entry merged before).

    A loser tree: every inner node keeps the entry that lost there, with the length
    it shares with the winner. Of two entries above the last winner, the one that
    shares more with it is smaller; only a tie needs a look at the bytes, and these
    start where the known common prefix ends."""
    leaves = 1 << (len(runs) - 1).bit_length()
    runs = [*runs, *repeat(iter(()), leaves - len(runs))]
    done = (b"", -1)
    heads, known = map(list, zip(*(next(run, done) for run in runs)))

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        n = _mismatch(heads[a], heads[b], known[a])
        if n < _WIDTH and heads[a][n] > heads[b][n]:
            a, b = b, a
        known[b] = n
        return a, b

    winners, losers = [*repeat(0, leaves), *range(leaves)], [0] * leaves
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while known[winner] >= 0:
        yield winner, heads[winner], known[winner]
        heads[winner], known[winner] = next(runs[winner], done)
        node = (winner + leaves) >> 1
        while node:
            other = losers[node]
            mine, its = known[winner], known[other]
            if mine < its:
                losers[node], winner = winner, other
            elif mine == its:
                winner, losers[node] = play(winner, other)
            node >>= 1


# --- which strings are repeated ------------------------------------------------------------

def _repeated(entries: np.ndarray, shared: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with a string that also stands earlier, and the largest and smallest
    distance of such a string's start from the anchor. The entries are distinct;
    ``shared`` are common-prefix lengths of neighbours; ``order`` numbers the places
    in the corpus."""
    n, before, after = len(entries), *entries[:, -2:].T.astype(np.int64)
    group = np.cumsum(shared < GRAM)
    back = np.concatenate((group.astype(">u4").view(np.uint8).reshape(n, 4), entries[:, LENGTH:-2]), axis=1)
    by_back = _order(back)
    back_shared = np.maximum(_shared(back[by_back]) - 4, -1)
    same = np.concatenate(([False], group[by_back][1:] == group[by_back][:-1]))
    back_shared = np.where(same, back_shared, -1)

    def best(lengths: np.ndarray) -> np.ndarray:
        return np.maximum(lengths, np.append(lengths[1:], -1))

    right, left = best(np.where(shared < GRAM, -1, shared)), np.empty(n, np.int64)
    left[by_back] = best(back_shared)
    possible = np.maximum(after, LENGTH - right) <= np.minimum(before, left)

    highest, lowest = np.full(n, -1), np.full(n, LENGTH)
    rows = np.flatnonzero(possible)
    rows = rows[np.argsort(order[rows])]
    for start in range(int(after[rows].min()), int(before[rows].max()) + 1) if len(rows) else ():
        here = rows[(after[rows] <= start) & (start <= before[rows])]
        if len(here) < 2:
            continue
        ahead, behind = np.cumsum(shared < LENGTH - start), np.empty(n, np.int64)
        behind[by_back] = np.cumsum(back_shared < start)
        _, first, which = np.unique(ahead[here] * (n + 1) + behind[here], return_index=True, return_inverse=True)
        again = here[first[which] < np.arange(len(here))]
        highest[again] = np.maximum(highest[again], start)
        lowest[again] = np.minimum(lowest[again], start)
    hit = np.flatnonzero(highest >= 0)
    return hit, highest[hit], lowest[hit]


def _spans(data: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated text from all runs of one part; empties the list."""
    runs = [_unpack(d, **_RUN_KINDS) for d in data]
    data.clear()
    if not runs:
        return
    firsts = np.cumsum([0, *(len(r["at"]) for r in runs)])
    doc_ids = np.concatenate([r["ids"][r["doc"]] for r in runs])
    digests = np.concatenate([r["digests"][r["doc"]] for r in runs])
    at = np.concatenate([r["at"] for r in runs])
    streams = [_strings(r["shared"], r["rest"]) for r in runs]
    del runs
    following = firsts.tolist()
    entries: list[bytes] = []
    shared: list[int] = []
    rows: list[int] = []

    copies: list[tuple[int, int, int]] = []  # later places of an entry, with its reach

    def spans(row: np.ndarray, highest: np.ndarray, lowest: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc_ids[row], digests[row], at[row] - highest, at[row] - lowest + LENGTH)], list(_SPAN_KINDS))

    def compare() -> pa.RecordBatch:
        row = np.array(rows, np.int64)
        order = np.empty(len(row), np.int64)
        places = np.lexsort((at[row], digests[row], doc_ids[row]))
        moved = np.zeros(len(row), bool)
        moved[1:] = np.any([np.diff(x[row][places]) != 0 for x in (at, digests, doc_ids)], axis=0)
        order[places] = np.cumsum(moved)
        hit, highest, lowest = _repeated(np.frombuffer(b"".join(entries), np.uint8).reshape(-1, _WIDTH),
                                         np.array(shared, np.int64), order)
        return spans(row[hit], highest, lowest)

    def place(row: int) -> tuple[int, int, int]:
        return doc_ids[row], digests[row], at[row]

    alone = 0  # entries since the last that shared too little: a group of one is dropped
    for run, entry, n in merge(streams):
        row = following[run]
        following[run] += 1
        if n == _WIDTH:
            here, earliest = place(row), place(rows[-1])
            if here != earliest:  # else a repeated table row
                if here < earliest:
                    rows[-1], row = row, rows[-1]
                copies.append((row, entry[-2], entry[-1]))
                if len(copies) >= _CLASSES:
                    yield spans(*np.array(copies).T)
                    copies.clear()
            continue
        if n < GRAM:
            if alone == 1:
                entries.pop(), shared.pop(), rows.pop()
            if len(entries) >= _CLASSES:
                yield compare()
                entries, shared, rows = [], [], []
            alone = 0
        alone += 1
        entries.append(entry)
        shared.append(n)
        rows.append(row)
    if copies:
        yield spans(*np.array(copies).T)
    yield compare()


# --- the operator ---------------------------------------------------------------------------

def common_anchors(documents: DataFrame) -> list[int]:
    """Signed hashes of the anchors that stand most often in a sample of ``documents``.
    Which ones they are changes the work that repeated_spans has, not its result."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = common_table([])
        for batch in batches:
            for body in batch.column("body"):
                view = memoryview(body.as_buffer())
                for offset in range(0, len(view) - LENGTH + 1, _SLICE):
                    text = np.frombuffer(view[offset:offset + _SLICE + LENGTH - 1], np.uint8)
                    found = anchors(text, np.array([len(text)]), none)[1]
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    counts = documents.sample(_SAMPLE, seed=0).select("body").mapInArrow(hashes, "hash bigint").groupBy("hash").count()
    return [r["hash"] for r in counts.filter(F.col("count") >= _COMMON).orderBy(F.desc("count")).limit(_MOST_COMMON).collect()]


def merge_tasks(texts: DataFrame) -> int:
    """Merge tasks for the column ``text``: as many as Spark has shuffle partitions, and
    more where a task would otherwise get too much text for its memory."""
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // _PART))


def repeated_spans(documents: DataFrame, parts: int) -> DataFrame:
    """span_id, span_digest, start, end: runs of bytes covered by strings that stand
    earlier; runs may overlap. ``documents`` has id, digest and body (bytes)."""
    often = common_anchors(documents)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = common_table(often)

        def runs() -> Iterator[tuple[int, bytes | None, bytes | None]]:
            texts, size = [], 0
            for batch in batches:
                for key, digest, body in zip(*(batch.column(i) for i in range(3))):
                    key, digest, view = key.as_py(), digest.as_py(), memoryview(body.as_buffer())
                    for offset in range(0, len(view) - LENGTH + 1, _SLICE):
                        piece = bytes(view[offset:offset + _SLICE + LENGTH - 1])
                        texts.append((key, digest, offset, piece))
                        size += len(piece)
                        if size >= _RUN:
                            yield from _sorted_runs(texts, parts, common)
                            texts, size = [], 0
            if texts:
                yield from _sorted_runs(texts, parts, common)

        for part, run, spans in runs():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([run], pa.binary()), pa.array([spans], pa.binary())], ["part", "run", "spans"])
        pa.default_memory_pool().release_unused()  # the worker lives on, idle or for other tasks

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = []
        for batch in batches:
            for run, spans in zip(batch.column("run"), batch.column("spans")):
                if spans.is_valid:
                    yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in _unpack(spans.as_py(), **_SPAN_KINDS).items()})
                else:
                    data.append(run.as_py())
        yield from _spans(data)
        pa.default_memory_pool().release_unused()

    return (documents.select("id", "digest", "body").mapInArrow(sort, "part int, run binary, spans binary")
            .repartitionById(parts, "part")
            .mapInArrow(join, "span_id bigint, span_digest int, start bigint, end bigint"))


def _packed(text: Column) -> Column:
    """Compressed bytes of a text, for the exchange."""
    @F.arrow_udf("binary")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.array([pack(text.as_py()) if text.is_valid else None for text in batch], pa.binary())

    return apply(text.cast("binary"))


def _bytes(body: bytes, start: int, end: int) -> bytes:
    return body[start:end]


def _whole_characters(body: bytes, start: int, end: int) -> bytes:
    """The characters that lie in ``body[start:end]`` with all their bytes."""
    while start < end and body[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(body) and body[end] & 0xC0 == 0x80:
        end -= 1
    return body[start:end]


def _cut(packed: Column, spans: Column, piece: Callable[[bytes, int, int], bytes]) -> Column:
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def row(body: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
        kept, at, n = [], -1, 0
        for i in np.argsort(starts):
            start, end = int(starts[i]), int(ends[i])
            if start > at:
                kept.append(piece(body, max(at, 0), start))
                n += 1
            at = max(at, end)
        rest = b"".join(kept) + piece(body, max(at, 0), len(body))
        return len(body), len(body) - len(rest), n, rest

    def rows(cut: list[tuple]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(x, f.type) for x, f in zip(zip(*cut) if cut else ((),) * len(kind), kind)], fields=list(kind))

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        unpack = zstandard.ZstdDecompressor().decompress
        for bodies, found in batches:
            cut = []
            for body, spans in zip(bodies, found):
                if not body.is_valid:
                    cut.append((0, 0, 0, None))
                elif not spans.is_valid:
                    whole = unpack(body.as_py())
                    cut.append((len(whole), 0, 0, whole))
                else:
                    cut.append(row(unpack(body.as_py()), *(spans.values.field(i).to_numpy() for i in (0, 1))))
                if len(cut) == _TEXTS:
                    yield rows(cut)
                    cut = []
            yield rows(cut)

    # Else a filter on the result has Spark cut each text once for the filter and once more after it.
    return apply.asNondeterministic()(packed, spans)


def remove_repeats(documents: DataFrame, into: str = "repeats", parts: int | None = None, whole_characters: bool = False) -> DataFrame:
    """Replaces the text by a struct column ``into``: n_bytes of the text, n_removed of
    them, n_spans (runs of removed bytes) and kept, the remaining bytes.

    A byte goes if a string of LENGTH bytes over it also stands earlier: in a document
    with a smaller doc_id, or in the same one with an earlier start. Short texts
    lose nothing, and for a null text kept is null. Repeated rows count as one document; documents that share an
    id are ordered by their text's hash, and a null id comes first. ``parts`` is the
    number of merge tasks, by default as many as the texts' size asks for. With
    ``whole_characters``, a character goes with any of its bytes. A column named like
    ``into`` is replaced; all others are kept.
    """
    documents, names = set_aside(documents.drop(into), "doc_id", "text")
    parts = parts or merge_tasks(documents)
    key, digest, packed = f"{into}_id", f"{into}_digest", f"{into}_packed"
    text = F.coalesce("text", F.lit(""))
    keyed = documents.withColumns({key: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)), digest: F.hash(text)})
    spans = repeated_spans(keyed.select(
        F.col(key).alias("id"), F.col(digest).alias("digest"), text.cast("binary").alias("body")), parts)
    spans = spans.groupBy("span_id", "span_digest").agg(F.collect_set(F.struct("start", "end")).alias(f"{into}_spans"))
    return (keyed.withColumn(packed, _packed(F.col("text"))).drop("text").join(spans, (F.col(key) == F.col("span_id")) & (F.col(digest) == F.col("span_digest")), "left")
            .withColumn(into, _cut(F.col(packed), F.col(f"{into}_spans"), _whole_characters if whole_characters else _bytes))
            .drop(key, digest, packed, "span_id", "span_digest", f"{into}_spans").withColumnsRenamed(names))


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """Documents without repeated text, cut between characters. n_chars is brought up to
    date, and documents of which nothing is left go."""
    plain, names = set_aside(documents, "doc_id", "text", "n_chars")
    cut = remove_repeats(plain, "repeats", whole_characters=True)
    removed = F.col("repeats.n_removed") > 0
    cut = cut.filter(~removed | (F.length("repeats.kept") > 0)).withColumn("text", F.col("repeats.kept").cast("string"))
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.when(removed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.select(plain.columns).withColumnsRenamed(names)
