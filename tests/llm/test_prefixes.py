import hashlib
import random

import pytest
from pyspark.sql import functions as F

from silvertide.llm import prefixes
from silvertide.llm.prefixes import prefix_tree
from silvertide.llm.queries import shared_prefixes

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, head int"
BRANCHES = "conv_id bigint, base_id bigint, head int, skip int"


def plain_tree(turns, branches):
    """The tree of texts that are really put together."""
    stored = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    texts = {c: [t[2:] for t in sorted(own)] for c, own in stored.items()}
    built = {c: tuple(texts.get(base, [])[:head] + texts.get(c, [])[skip:]) for c, base, head, skip in branches}
    members = {}
    for c, path in built.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[:-1] == p for q in members)
        ends = ",".join(str(c) for c in sorted(convs) if built[c] == path)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children(path),
                     sum(not children(p) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def compare(spark, turns, branches):
    table = spark.createDataFrame([(*t, 1, 1) for t in turns], TURNS).repartition(3)
    found = shared_prefixes(table, spark.createDataFrame(branches, BRANCHES))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_tree(turns, branches)


def test_tree_equals_that_of_rebuilt_texts(spark):
    draw = random.Random(2)
    # Chat turns made up for the test; few different ones, so that prefixes meet.
    turns = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(["a", "é漢", "", None, "long " * 9]))
             for c in range(-4, 36) for t in range(draw.randrange(1, 6))]
    turns += turns[:9] + [(3, None, "user", "a"), (3, None, "user", "b"), (None, 1, "user", "a")] + [(c, 0, "user", "same") for c in range(9000, 9020)]
    convs = sorted({t[0] for t in turns if t[0] is not None})
    branches = [(c, draw.choice([*convs, 777, None]), draw.randrange(6), draw.randrange(6)) for c in convs] + [(50_000, 1, 2, 0), (50_001, 777, 2, 0)]
    compare(spark, turns, branches)


def test_long_conversation_and_copies(spark):
    copies = [(c, t, "user", str(t // 2)) for c in (1, 2, 5) for t in range(70)]
    compare(spark, copies, [(1, 2, 33, 33), (2, 1, 70, 70), (5, 1, 40, 10)])


def test_stored_conversations_alone_and_none(spark):
    table = spark.createDataFrame([(1, 0, "user", "a", 0, 0), (2, 0, "user", "a", 0, 0), (2, 1, "user", "b", 0, 0)], TURNS)
    nodes = prefix_tree(table).nodes.select("conv_id", "depth", "n_convs", "saved_chars")
    assert sorted(map(tuple, nodes.collect())) == [(1, 0, 2, 1), (1, 1, 2, 1), (2, 2, 1, 0)]
    assert prefix_tree(table.limit(0)).nodes.count() == 0


def test_different_turns_with_one_digest_are_refused(spark, monkeypatch):
    table = spark.createDataFrame([(1, 0, "user", "a", 0, 0), (2, 0, "user", "b", 0, 0)], TURNS)
    monkeypatch.setattr(prefixes, "turn_digest", lambda: [F.lit(7).cast("bigint").alias(f"digest{i}") for i in range(3)])
    with pytest.raises(ValueError, match="one digest"):
        prefix_tree(table)
