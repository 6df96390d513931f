"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Two fingerprints that differ in at most ``distance`` bits, cut into
``distance // 2 + 1`` segments, have a segment that differs in at most one bit.
Every segment is therefore indexed once per bit with that bit left out; an
equality join on these one-wildcard variants finds all candidates, and the bit
distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from silvertide.llm.state import checkpointed, set_aside
from silvertide.llm.text import utf8
from silvertide.plans.components import connected_components

_SLICE = 1 << 16  # shingles whose bits are counted at a time
_SMALL = 16  # larger groups of candidates are searched breadth first
_SPREAD = 16  # join keys that the fingerprints of one component are dealt to


def simhash(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """Unsigned 64-bit fingerprint: bit i is set if it is set in over half of the
    shingles' XXH64 hashes. A shorter text is one shingle; no words give 0."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1))
    ends = ends[-n:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + _SLICE].tolist(), ends[at:at + _SLICE].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""
    @F.arrow_udf("bigint")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([simhash(text.as_py(), shingle) for text in batch], np.uint64).view(np.int64))

    return apply(utf8(text))


def variants(bits: Column, distance: int) -> Column:
    """Array of integers, one per bit of the fingerprint: the segment that holds
    the bit, without the bit, together with the bit's number."""
    segments = max(2, distance // 2 + 1)
    edges = [64 * i // segments for i in range(segments + 1)]
    return F.array(*(
        F.shiftrightunsigned(bits, low).bitwiseAND(F.lit(((1 << (high - low)) - 1) & ~(1 << (bit - low)))) * 64 + bit
        for low, high in zip(edges, edges[1:]) for bit in range(low, high)))


def _pairs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within ``distance`` bits inside each group of
    equal (sorted) keys. A group costs links in proportion to its size, not to its
    pairs: large ones give a spanning forest."""
    left, right = [], []
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= _SMALL, sizes)
    for step in range(1, _SMALL):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & small[:-step])
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= distance]
        left.append(prints[i])
        right.append(prints[i + step])
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        rest, reached = prints[start:start + size], []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            node = reached.pop()
            near = np.bitwise_count(rest ^ node) <= distance
            if near.any():
                left.append(np.full(near.sum(), node))
                right.append(rest[near])
                reached.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (u, v) between distinct fingerprints, column ``bits``, that connect all
    that are within ``distance`` bits of each other, directly or over others."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = bits = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            bits = np.concatenate((bits, batch.column(1).to_numpy()))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last group may go on
            if whole:
                yield link(keys[:whole], bits[:whole])
                keys, bits = keys[whole:], bits[whole:]
        if len(keys):
            yield link(keys, bits)

    def link(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        u, v = (x.view(np.int64) for x in _pairs(keys, bits.view(np.uint64), distance))
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(u, v)), pa.array(np.minimum(u, v))], ["u", "v"])

    indexed = prints.select(F.explode(variants(F.col("bits"), distance)).alias("variant"), "bits")
    return (indexed.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(search, "u bigint, v bigint").distinct())


def _grouped(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, digest (of the text), bits, component (its smallest fingerprint) and
    component_id (its smallest doc_id) of each document."""
    marked = checkpointed(documents.select(
        "doc_id", F.xxhash64("text").alias("digest"), fingerprint(F.col("text"), shingle).alias("bits")))
    prints = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    linked = connected_components(near_links(prints.select("bits"), distance))
    linked = linked.select(F.col("node").alias("bits"), "component").union(linked.select("component", "component").distinct())
    placed = prints.join(linked, "bits", "left")
    smallest = placed.dropna(subset="component").groupBy("component").agg(F.min("first").alias("least")).withColumn(
        "spread", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    member = placed.withColumns({"component": F.coalesce("component", "bits"), "spread": F.pmod(F.xxhash64("bits"), F.lit(_SPREAD))}).join(
        smallest, ["component", "spread"], "left").select("bits", "component", F.coalesce("least", "first").alias("component_id"))
    return marked.join(member, "bits")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (as a signed integer) and component_id: the smallest
    doc_id reachable over fingerprints within ``distance`` bits of each other.

    Documents without words share fingerprint 0 and are linked like any other.
    Repeated rows come back as often as they occur; a component whose documents
    all lack an id has a null component_id.
    """
    return _grouped(documents, shingle, distance).select("doc_id", F.col("bits").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged: the one
    with the smallest doc_id, and of several with that id, or of a group without ids,
    the one whose text has the smallest hash. A repeated row stays once."""
    choice = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    kept = (_grouped(documents, shingle, distance).groupBy("component").agg(F.min(choice).alias("choice"))
            .select(F.col("choice.doc_id").alias("kept_id"), F.col("choice.digest").alias("kept_digest")))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_digest"))
    plain, names = set_aside(documents, "doc_id", "text")
    return plain.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).withColumnsRenamed(names)
