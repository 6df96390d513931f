"""Prefix tree of conversations that were branched from others.

A branch consists of the first turns of a base conversation and of turns of its own.
Its text is never put together. Each stored turn has a digest, each sequence of turns a
fingerprint, and the fingerprint of two joined sequences follows from theirs:

    join((n, a), (m, b)) = (n + m, a + BASE**n * b)    modulo a prime, in three lanes

so every prefix of a branch is a head of its base joined with a part of its own turns.
Equal prefixes have equal fingerprints. The converse is verified: within a group of
prefixes, all lead to one shorter prefix and end in one digest, and no two different
stored turns share a digest, which compares the turns' texts where they are stored.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from silvertide.llm.state import checkpointed

PRIME = 2**31 - 1
_LANES = range(3)
_BASES = [random.Random(lane).randrange(2**20, PRIME) for lane in _LANES]
# Conversations whose ids differ in these low bits alone are gathered in one row.
_ID_BITS = 12


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``: one row per distinct prefix, named by the smallest conversation that starts
    with it (conv_id) and its length (depth); the node's last turn is that conversation's turn.
    ``ends``: the node at which each conversation ends, as node_high and node_low."""
    nodes: DataFrame
    ends: DataFrame


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the power of a whole number below 2**31, modulo the prime."""
    power = F.lit(1).cast("bigint")
    for bit in range(31):
        power = power * F.when(exponent.bitwiseAND(1 << bit) != 0, pow(base, 1 << bit, PRIME)).otherwise(1) % PRIME
    return power


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's position in its conversation, its digest, and the fingerprint and length
    (in code points) of all turns up to it.

    Turns stand in order of turn, then role, then text; null turns come first, and a null role
    or text counts as empty. Rows without a conv_id belong to no conversation.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(
        "conv_id", F.row_number().over(order).alias("position"), F.char_length("text").cast("bigint").alias("chars"),
        F.sum(F.char_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("chars_to"), *turn_digest())
    weighted = placed.select("*", *[(F.col(f"digest{i}") * _power(b, F.col("position") - 1) % PRIME).alias(f"term{i}")
                                    for i, b in enumerate(_BASES)])
    running = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return weighted.select("conv_id", "position", "chars", "chars_to",
                           *[(F.sum(f"term{i}").over(running) % PRIME).alias(f"print{i}") for i in _LANES])


def turn_digest() -> list[Column]:
    """Digest of the columns role and text, as one column per lane; never zero."""
    return [(F.pmod(F.xxhash64(F.lit(i), "role", "text"), F.lit(PRIME - 1)) + 1).alias(f"digest{i}") for i in _LANES]


def verify_digests(conversations: DataFrame) -> None:
    """Ends the job if two different stored turns have one digest."""
    turns = conversations.select(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digests = [f"digest{i}" for i in _LANES]
    shared = turns.select("*", *turn_digest()).distinct().groupBy(*digests).count().filter("count > 1")
    if not shared.isEmpty():
        raise ValueError("two different turns have one digest: change the bases of the fingerprints")


def rebuilt_prefixes(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One slim row for every prefix of every branch, the empty one included.

    ``high`` and ``low`` hold its fingerprint and depth, ``up_high`` and ``up_low`` those of
    the prefix that is one turn shorter, ``before`` the code points of that one.
    """
    prints = [f"print{i}" for i in _LANES]
    branch = branches.groupBy("conv_id").agg(F.min(F.struct("base_id", "head", "skip")).alias("b")).select("conv_id", "b.*")
    facts = ["position", "chars", "chars_to", *prints]
    heads = branch.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").filter("position <= head").select(
        "conv_id", F.lit(0).alias("part"), "skip", *facts)
    own = branch.join(turns, "conv_id").select("conv_id", F.lit(1).alias("part"), "skip", *facts)
    empty = branch.select("conv_id", F.lit(-1).alias("part"), "skip", F.lit(0).alias("position"),
                          *[F.lit(0).cast("bigint").alias(c) for c in facts[1:]])

    whole = Window.partitionBy("conv_id")
    sequence = F.struct("position", "chars_to", *prints)
    joined = empty.unionByName(heads).unionByName(own).select(
        "*", F.max(F.when(F.col("part") < 1, sequence)).over(whole).alias("h"),
        F.max(F.when((F.col("part") == 1) & (F.col("position") <= F.col("skip")), sequence)).over(whole).alias("s"),
    ).filter("part < 1 or position > skip")

    is_own = F.col("part") == 1
    skipped = lambda field: F.coalesce(F.col(f"s.{field}"), F.lit(0))
    depth = F.when(is_own, F.col("h.position") + F.col("position") - F.col("skip")).otherwise(F.col("position"))
    moved = []
    for lane, base in enumerate(_BASES):
        # Own turns carry the weights of their stored positions; here they move behind the head.
        part = F.pmod(F.col(f"print{lane}") - skipped(f"print{lane}"), F.lit(PRIME))
        shift = F.col("h.position") - F.col("skip")
        weight = F.when(shift >= 0, _power(base, shift)).otherwise(_power(pow(base, -1, PRIME), -shift))
        moved.append(F.when(is_own, (F.col(f"h.print{lane}") + part * weight) % PRIME).otherwise(F.col(f"print{lane}")).alias(f"f{lane}"))
    chars_to = F.when(is_own, F.col("h.chars_to") + F.col("chars_to") - skipped("chars_to")).otherwise(F.col("chars_to"))
    prefixes = joined.select("conv_id", depth.cast("bigint").alias("depth"), "chars", (chars_to - F.col("chars")).alias("before"), *moved)

    packed = prefixes.select("conv_id", "depth", "chars", "before", (F.col("f0") * 2**31 + F.col("f1")).alias("high"),
                             (F.col("f2") * 2**31 + F.col("depth")).alias("low"))
    along = whole.orderBy("depth")
    return packed.select("*", F.lag("high").over(along).alias("up_high"), F.lag("low").over(along).alias("up_low"),
                         F.lead("depth").over(along).isNull().alias("last"))


def prefix_tree(conversations: DataFrame, branches: DataFrame | None = None) -> PrefixTree:
    """The tree of all prefixes (sequences of role and text) of the branched conversations.

    ``conversations`` has conv_id, turn, role and text. ``branches`` has conv_id, base_id, head
    and skip: the branch starts with the first ``head`` stored turns of ``base_id`` (all if it
    has fewer, none if it is absent) and goes on after the first ``skip`` turns of its own.
    Without ``branches`` every conversation stands for itself. Of a conv_id's repeated
    branches the smallest counts; other columns are ignored; empty tables give an empty tree.

    Nodes have conv_id, depth, parent_conv_id, n_convs (conversations that start with the
    prefix), n_children, n_leaves (childless nodes of the subtree), and saved_chars: the code
    points that the subtree's turns would take more if each conversation stored its own.
    """
    if branches is None:
        branches = conversations.filter("conv_id is not null").select("conv_id").distinct().selectExpr(
            "conv_id", "cast(null as bigint) base_id", "0 head", "0 skip")
    verify_digests(conversations)
    prefixes = checkpointed(rebuilt_prefixes(stored_turns(conversations), branches))

    # The smallest conversation of a node owns it. It then owns all its deeper nodes, too, so one
    # depth says which nodes a conversation owns, and sums over a subtree are sums over members.
    owners = prefixes.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"),
        F.every(F.col("last")).alias("leaf"))
    owned = owners.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.min("before").alias("shared"),
                                          F.max("leaf").alias("leaf"))
    members = prefixes.join(owned, "conv_id", "left")
    total = F.max(F.col("before") + F.col("chars")).over(Window.partitionBy("conv_id"))
    members = members.withColumn("shared", F.coalesce("shared", total))
    same = lambda c: F.min(c).eqNullSafe(F.max(c))
    nodes = members.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if(~F.col("last") & (F.col("owned_from") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_chars"),
        F.min("owned_from").alias("owned_from"), F.min("up_high").alias("up_high"), F.min("up_low").alias("up_low"),
        (same("up_high") & same("up_low") & same("chars")).alias("verified"))
    nodes = nodes.withColumn("conv_id", F.when(F.col("verified"), F.col("conv_id")).otherwise(
        F.raise_error(F.lit("different prefixes have one fingerprint: change the bases of the fingerprints")).cast("bigint")))

    # A node's parent has the same owner, except where the owner leaves the path of a smaller one.
    parent = owners.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent"))
    leaves_path = F.col("owned_from") == F.col("depth")
    inside = nodes.filter(~leaves_path | (F.col("depth") == 0)).withColumn("parent", F.when(F.col("depth") > 0, F.col("conv_id")))
    branched = nodes.filter(leaves_path & (F.col("depth") > 0)).join(parent, ["up_high", "up_low"])
    columns = ["conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_chars",
               F.col("high").alias("node_high"), F.col("low").alias("node_low")]
    ends = prefixes.filter("last").select("conv_id", F.col("high").alias("node_high"), F.col("low").alias("node_low"))
    return PrefixTree(inside.select(*columns).unionByName(branched.select(*columns)), ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the digest of its conversations' ids, ascending and joined by commas.

    Ids are first joined within small ranges; a node's ranges then pass through the hash one
    after another, so no task holds a node's ids, however many end there.
    """
    key = ["node_high", "node_low"]
    ranges = ends.groupBy(*key, F.shiftright("conv_id", _ID_BITS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch[c].to_pylist() for c in (*key, "ids"))):
                if node == (high, low):
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (high, low), sha256(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 3
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*key, "ends_sha256"])

    return ranges.repartition(*key).sortWithinPartitions(*key, "range").mapInArrow(
        digest, "node_high bigint, node_low bigint, ends_sha256 string")
