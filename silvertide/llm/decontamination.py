"""Benchmark decontamination: find test passages inside training documents.

Both sides are reduced to lower-case alphanumeric words. A benchmark item is
cut into windows of consecutive words, and every place where a window stands in
a document is found with the Wu-Manber multi-pattern search: a table of short
blocks tells how far the search may jump, the last block of a pattern's head
selects a bucket of patterns, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from silvertide.llm.state import checkpointed
from silvertide.llm.text import per_text, spaced_words

_BLOCK = 8  # longest block, in bytes, that the shift table is keyed by
_ROOM = 4  # entries of the shift table for each block of a pattern


class WuManber:
    """Search for many distinct byte strings at once.

    Patterns are grouped by length (a power of two each), because the shortest
    pattern of a group limits how far its search can jump. Everything is kept in
    flat arrays: blocks that share an entry of the shift table get the smallest
    of their jumps, which costs time at most."""

    def __init__(self, patterns: Sequence[bytes]):
        groups: dict[int, list[int]] = defaultdict(list)
        for number, pattern in enumerate(patterns):
            groups[len(pattern).bit_length()].append(number)
        self.text = b"".join(patterns)
        self.ends = array("Q", np.cumsum([len(p) for p in patterns], dtype=np.uint64).tobytes())
        self.tables = [self._table(patterns, group) for _, group in sorted(groups.items())]

    @staticmethod
    def _table(patterns: Sequence[bytes], group: list[int]) -> tuple:
        head = min(len(patterns[n]) for n in group)
        block = max(1, min(_BLOCK, head // 2))
        heads = np.frombuffer(b"".join(patterns[n][:head] for n in group), np.uint8).reshape(-1, head)
        blocks = np.zeros((head - block + 1, len(group)), np.uint64)  # one row for each place in the head
        for at in range(block):
            blocks |= heads[:, at:at + len(blocks)].T.astype(np.uint64) << np.uint64(8 * at)
        room = _ROOM * len(np.unique(blocks)) | 1
        shifts = np.full(room, min(len(blocks), 255), np.uint8)
        for jump in reversed(range(len(blocks))):  # the smallest jump is written last and stays
            codes = blocks[len(blocks) - 1 - jump] % np.uint64(room)
            shifts[codes] = min(jump, 255)
        keys = codes << np.uint64(32) | np.array([crc32(patterns[n][:head]) for n in group], np.uint64)
        order = np.argsort(keys)
        return head, block, shifts.tobytes(), array("Q", keys[order].tobytes()), array("Q", np.array(group, np.uint64)[order].tobytes())

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, number of the pattern) of every occurrence, overlapping ones included."""
        size, code_of = len(text), int.from_bytes
        for head, block, shifts, keys, numbers in self.tables:
            end, room = head, len(shifts)
            while end <= size:
                code = code_of(text[end - block:end], "little") % room
                shift = shifts[code]
                if shift:
                    end += shift
                    continue
                start = end - head
                key = code << 32 | crc32(text[start:end])
                at = bisect_left(keys, key)
                while at < len(keys) and keys[at] == key:
                    number = numbers[at]
                    pattern = self.text[self.ends[number - 1] if number else 0:self.ends[number]]
                    if text.startswith(pattern, start):
                        yield start, start + len(pattern), number
                    at += 1
                end += 1


def item_windows(text: bytes | None, words: int) -> list[bytes]:
    """Windows of ``words`` consecutive words; a shorter text is one window."""
    found = spaced_words(text).split()
    return [b" " + b" ".join(found[i:i + words]) + b" " for i in range(max(1, len(found) - words + 1))] if found else []


def _searcher(owners: dict[bytes, set[str]]):
    search = WuManber(list(owners))
    names = sorted(set().union(*owners.values()))
    place = {name: i for i, name in enumerate(names)}
    # The items of window n are held[first[n]:first[n + 1]], as places in names.
    first = array("Q", [0, *np.cumsum([len(items) for items in owners.values()], dtype=np.uint64).tolist()])
    held = array("Q", [place[item] for items in owners.values() for item in items])

    def row(text: bytes | None) -> tuple:
        body, runs, items = spaced_words(text), [], set()
        for start, end, window in sorted(search.find(body)):
            end -= 1
            items.update(held[first[window]:first[window + 1]])
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        spans, word, at = [], 0, 0
        for start, end in runs:
            word += body.count(b" ", at, start)
            last = word + body.count(b" ", start, end)
            spans.append({"first": word, "end": last})
            word, at = last, end
        return max(0, body.count(b" ") - 1), spans, [names[i] for i in sorted(items)]

    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    return per_text(row, "struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>>",
                    pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))


def _blocks(benchmark: DataFrame, words: int, max_windows: int) -> Iterator[dict[bytes, set[str]]]:
    """Windows with the items that they stand in, a block at a time; at least one block."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    rows, blocks = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna(), 0
    for item, text in rows.toLocalIterator():
        for window in item_windows(bytes(text), words):
            owners[window].add(item)
        if len(owners) >= max_windows:
            yield owners
            owners, blocks = defaultdict(set), blocks + 1
    if owners or not blocks:
        yield owners


def _covered(spans: Column) -> Column:
    """Words inside the union of spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda s, x: F.struct(F.greatest(s.end, x.end).alias("end"),
                              (s.n + F.greatest(F.lit(0), x.end - F.greatest(x.first, s.end))).alias("n")),
        lambda s: s.n)


def mark_contamination(documents: DataFrame, benchmark: DataFrame, into: str = "contamination", words: int = 10,
                       max_windows: int = 200_000) -> DataFrame:
    """Adds a struct column ``into``: n_words, n_hit (words inside any benchmark
    window), items (ids, as strings, of the items found) and spans (runs of hit
    words, from ``first`` up to but without ``end``).

    Only a block of ``max_windows`` benchmark windows (and the rest of the item
    that fills it) is sent to the executors at once. If there are several, the
    documents are written once, and each further block reads their texts and adds
    what it finds. Null or empty documents have no words; items without a word or
    an id are never found; repeated rows are judged alike; all other columns are
    kept as they are.
    """
    blocks, text, row, more = _blocks(benchmark, words, max_windows), F.col("text"), f"{into}_row", f"{into}_more"
    documents, later = documents.withColumn(into, _searcher(next(blocks))(text)), []
    for owners in blocks:
        if not later:
            documents = checkpointed(documents.withColumn(row, F.monotonically_increasing_id()))
        hits = documents.select(row, _searcher(owners)(text).alias(more)).filter(F.size(F.col(more).spans) > 0)
        later.append(checkpointed(hits))
    found = F.col(into)
    spans, items = found.spans, found["items"]
    if later:
        hits = reduce(DataFrame.union, later).groupBy(row).agg(F.collect_list(more).alias(more))  # one entry a block
        documents = documents.join(hits, row, "left")
        others = F.coalesce(F.col(more), F.array())
        spans = F.concat(spans, F.flatten(F.transform(others, lambda b: b.spans)))
        items = F.array_sort(F.array_distinct(F.concat(items, F.flatten(F.transform(others, lambda b: b["items"])))))
    return documents.withColumn(into, F.struct(
        found.n_words.alias("n_words"), _covered(spans).alias("n_hit"), items.alias("items"),
        F.array_sort(spans).alias("spans"))).drop(row, more)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Documents in which no benchmark window stands, with their columns unchanged."""
    mark = "contamination_found"
    return mark_contamination(documents, benchmark, mark, words).filter(F.col(mark).n_hit == 0).drop(mark)
