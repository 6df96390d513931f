import random
import re

from silvertide.llm.decontamination import WuManber, drop_contaminated, mark_contamination
from tests.llm.conftest import ODD


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i:i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_search_finds_every_occurrence():
    random.seed(5)
    text = bytes(random.choices(b"ab ", k=3000))
    patterns = sorted({text[i:i + n] for i in range(0, 2900, 97) for n in (1, 2, 5, 11, 40, 600)} | {b"abcabc"})
    found = sorted(WuManber(patterns).find(text))
    assert found == sorted((i, i + len(p), n) for n, p in enumerate(patterns) for i in range(len(text)) if text.startswith(p, i))


def test_marks_match_a_word_by_word_search(spark, documents):
    random.seed(1)
    items = [(i, " ".join(random.choices(["Ab", "c,", "dé", "E-f"], k=random.choice([1, 4, 10, 14])))) for i in range(12)]
    items += [(3, "second text of one item " * 3), (90, None), (91, "..."), (None, "a b c")]
    texts = ODD + [" ".join(random.choices(["ab", "C", "DÉ", "e f", "zz"], k=300)) for _ in range(20)] + [items[4][1] * 3]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for windows in (200_000, 9):  # in one block, and in several
        rows = mark_contamination(documents(texts), benchmark, "found", max_windows=windows).orderBy("doc_id").collect()
        usable = [(i, t) for i, t in items if i is not None]
        assert [(r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows] == [brute(t, usable) for t in texts]
        assert [r.text for r in rows] == texts and rows[0].kept == 1


def test_only_clean_documents_stay(spark, odd):
    benchmark = spark.createDataFrame([(1, "1 2 3 4 5 6 7 8 9 10 11")], "item_id bigint, text string")
    clean = drop_contaminated(odd, benchmark)
    assert clean.columns == odd.columns and clean.count() == odd.count() - 1
    assert drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()
    assert drop_contaminated(odd.limit(0), benchmark).count() == 0
