import random

import xxhash
from pyspark.sql import functions as F

from silvertide.llm.simhash import keep_one_of_each, near_duplicates, near_links, simhash
from silvertide.plans.components import connected_components
from tests.llm.conftest import ODD


def components(nodes, linked):
    """Smallest node that each node reaches."""
    least, todo = {}, sorted(nodes)
    for start in todo:
        stack = [] if start in least else [start]
        while stack:
            node = stack.pop()
            if node not in least:
                least[node] = start
                stack += [n for n in nodes if n not in least and linked(node, n)]
    return least


def test_fingerprint_counts_bits_of_all_shingles():
    text = "The quick\x0bbrown fox ÄB jumps the quick brown fox"
    words = "the quick brown fox Äb jumps the quick brown fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    assert simhash(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(b"a B") == xxhash.xxh64_intdigest(b"a b", 42) and simhash(None) == simhash(b" \n") == 0


def test_links_connect_all_within_distance(spark):
    random.seed(7)
    centres = [random.getrandbits(64) for _ in range(3)] + [0]
    prints = {c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))) for c in centres for _ in range(120)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed], "bits bigint")
    for distance in (1, 3, 4):
        found = {r.node: r.component for r in connected_components(near_links(frame, distance)).collect()}
        expected = components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
        assert {p: found.get(p, p) for p in signed} == expected


def test_groups_and_the_document_that_stays(documents):
    base = [str(random.Random(i).random()) for i in range(400)]
    texts = ODD + [" ".join(base), " ".join(base[:399] + ["other"]), " ".join(base)]
    table = documents(texts)
    found = {r.doc_id: r for r in near_duplicates(table).collect()}
    prints = {i: simhash((t or "").encode()) for i, t in enumerate(texts)}
    assert {i: r.fingerprint & (2**64 - 1) for i, r in found.items()} == prints
    groups = components(set(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == groups
    kept = keep_one_of_each(table.union(table))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    nameless = table.withColumn("doc_id", F.lit(None).cast("bigint"))
    assert near_duplicates(nameless).filter("component_id IS NULL").count() == len(texts)
    assert keep_one_of_each(table.limit(0)).count() == 0


def test_near_copies_without_an_id_go(documents):
    base = [[str(random.Random(i + 1000 * n).random()) for i in range(400)] for n in range(3)]
    texts = [" ".join(words[:400 - cut] + ["other"] * cut) for words in base for cut in (0, 1)]
    prints = [simhash(t.encode()) for t in texts]
    assert all((prints[i] ^ prints[i + 1]).bit_count() <= 4 for i in (0, 2, 4))
    # The first group has a document with an id, the others have none.
    table = documents(texts).withColumn("doc_id", F.when(F.col("doc_id") == 1, F.col("doc_id")))
    kept = [(r.doc_id, texts.index(r.text) // 2) for r in keep_one_of_each(table.union(table)).collect()]
    assert sorted(kept, key=lambda k: k[1]) == [(1, 0), (None, 1), (None, 2)]


def test_columns_named_like_its_own_stay(documents):
    names = ("kept_id", "kept_digest", "component", "bits", "digest")
    kept = keep_one_of_each(documents(["one and the same text"] * 2, **{n: F.lit(n) for n in names})).collect()
    assert [[r.doc_id, *(r[n] for n in names)] for r in kept] == [[0, *names]]
