"""The jobs on folders of tables, against plain Python over the same made-up rows."""

import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from silvertide.llm import queries, repeats
from tests.llm.conftest import ODD
from tests.llm.test_repeats import brute

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLOCK = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return PLAIN.findall((text or "").translate(UPPER))


def digest(text):
    return sha256(text.encode()).hexdigest()


# Everything below is made up for the tests, credentials and notices included.
SECRETS = ["password = hunter2hunter2", "API_KEY:'abcdefgh12345'", "ſecret=notasciiatall", "Token=short", "AKIA" + "A1B2" * 4,
           "AKIA123", "deadbeef" * 4, "é secret: \"Zm9vYmFyYmF6\"", "token=token=abcdefgh"]
NOTICES = ["CC BY 4.0", "licensed under the GNU General Public License", "All rights\nreserved.", "cc-by cc by", "all rights are reserved"]


@pytest.fixture(scope="module")
def tables():
    """(folder, texts by id, benchmark items): odd texts, copies, near copies, shared
    passages and one text of over two million characters."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(5000)]
    some = lambda n: " ".join(draw.choices(words, k=n))
    items = [(f"item-{i}", some(n)) for i, n in enumerate([14, 30, 10, 9, 3, 11])] + [("none", None), ("blank", " ."), ("twin", None)]
    items[-1] = ("twin", items[0][1])
    passage = some(60)
    texts = list(ODD)
    for i in range(120):
        parts = [some(draw.randint(0, 80))]
        if i % 4 == 0:
            parts.append(draw.choice(SECRETS))
        if i % 5 == 0:
            parts.append(draw.choice(NOTICES))
        if i % 6 == 0:
            parts.append((draw.choice(items)[1] or "").upper())
        if i % 7 == 0:
            parts.append(passage[draw.randint(0, 40):])
        if i % 8 == 0:
            parts.append("\nthe same line # *\n the same line\nthe same line # *")
        draw.shuffle(parts)
        texts.append(" ".join(parts))
    near = some(400)
    texts += [near, near, near + " end", near.replace(" ", "\n", 1), texts[20], texts[21]]
    long = some(330_000)
    cut = 2 << 20
    texts.append(long[:cut - 150] + passage + long[cut - 150:] + items[1][1] + " " + NOTICES[1] + " " + SECRETS[0])
    ids = draw.sample(range(10_000), len(texts))
    folder = tempfile.mkdtemp(prefix="silvertide-test-")
    pq.write_table(pa.table({"doc_id": ids, "text": texts, "lang": ["en"] * len(ids), "source": [f"host{i % 3}" for i in ids],
                             "n_chars": [len(t or "") for t in texts]}), f"{folder}/documents.parquet")
    pq.write_table(pa.table({"item_id": [i for i, _ in items], "text": [t for _, t in items]}), f"{folder}/benchmark.parquet")
    return folder, dict(zip(ids, texts)), items


def by_id(frame, *columns):
    rows = frame.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_hits(spark, tables):
    folder, texts, items = tables
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for at in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[at:at + 10])].add(item)
    lengths, expected = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        words, hit, found = plain_words(text), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if (window := tuple(words[at:at + n])) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[window]
        expected[doc] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    assert sum(e[4] for e in expected.values()) > 10
    assert by_id(queries.benchmark_hits(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_license_finds(spark, tables):
    folder, texts, _ = tables
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for doc, text in texts.items():
        words = plain_words(text)
        found = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at:at + len(phrase)]) == phrase)
        expected[doc] = (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None,
                         ",".join(sorted({label for _, label in found})))
    result = queries.license_finds(spark, folder)
    assert by_id(result, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(set(filter(None, base.split(","))) <= set(labels.split(",")) and 0 <= score <= 1
               for base, labels, score in by_id(result, "base_labels", "labels", "score").values())


def test_repeated_text(spark, tables):
    folder, texts, _ = tables
    expected = {}
    for doc, (kept, runs) in zip(sorted(texts), brute([texts[doc] for doc in sorted(texts)])):
        size = len((texts[doc] or "").encode())
        expected[doc] = (size, size - len(kept), runs, sha256(kept).hexdigest())
    assert sum(e[1] > 0 for e in expected.values()) > 10
    assert by_id(queries.repeated_text(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_near_duplicate_groups(spark, tables):
    folder, texts, _ = tables
    prints = {}
    for doc, text in texts.items():
        words = BLOCK.findall((text or "").translate(UPPER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[at:at + 4]).encode(), 42) for at in range(max(len(words) - 3, 1) if words else 0)]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            low = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= low < group[a]
            group[a] = min(low, group[a])
    assert max(Counter(group.values()).values()) >= 4
    assert by_id(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == {
        doc: (f"{prints[doc]:016x}", group[doc]) for doc in texts}


def test_shard_plan(spark, tables):
    folder, texts, _ = tables
    result = queries.shard_plan(spark, folder)
    assert by_id(result, "size", "text_crc32") == {
        doc: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for doc, t in texts.items()}
    slots = defaultdict(list)
    for shard, slot in by_id(result, "shard", "slot").values():
        slots[shard].append(slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_verdicts(spark, tables):
    folder, texts, _ = tables
    expected = {}
    for doc, text in texts.items():
        text = text or ""
        words = BLOCK.findall(text)
        seen, repeated = set(), 0
        for line in text.split("\n"):
            repeated += bool(BLOCK.search(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        again = {at + i for at, window in enumerate(windows) if often[window] > 1 for i in range(3)}
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again),
                         len(words) < 50 or 100 * len(again) > 50 * len(words))
    result = queries.quality_verdicts(spark, folder)
    assert by_id(result, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert not any(failed and kept for failed, kept in by_id(result, "base_failed", "kept").values())


def test_secret_finds(spark, tables):
    folder, texts, _ = tables
    kinds = {"assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 2, 8),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    expected = {}
    for doc, text in texts.items():
        found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        counts = Counter(kind for _, _, kind, _ in found)
        expected[doc] = (*(counts[kind] for kind in kinds), digest(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))))
    assert sum(e[0] for e in expected.values()) > 5
    assert by_id(queries.secret_finds(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_merge_tasks_grow_with_the_text(spark, documents, monkeypatch):
    table = documents(["é" * 500] * 40 + [None])
    assert repeats.merge_tasks(table) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(repeats, "_PART", 1000)
    assert repeats.merge_tasks(table) == 40
