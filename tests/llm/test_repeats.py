import random

import numpy as np

from pyspark.sql import functions as F

from silvertide.llm import repeats
from silvertide.llm.repeats import keep_first_copies, remove_repeats
from tests.llm.conftest import ODD


def brute(texts, length=100):
    """Kept bytes and number of removed runs, from a set of all strings seen so far."""
    seen, out = set(), []
    for text in texts:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - length + 1):
            if (string := body[at:at + length]) in seen:
                gone[at:at + length] = b"\x01" * length
            seen.add(string)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, g in zip(body, gone) if not g), runs))
    return out


def test_every_byte_of_an_earlier_string_goes(documents):
    random.seed(4)
    base = ["".join(random.choices(letters, k=n)) for letters, n in
            [("ab", 99), ("ab", 100), ("ab", 101), ("abcdefgh ", 400), ("é漢a", 200), ("a", 300), ("\x00b", 150)]]
    texts = list(ODD)
    for _ in range(60):
        text = "".join(random.choice(base)[random.randint(0, 60):][:random.randint(1, 400)] for _ in range(random.randint(0, 5)))
        at = random.randint(0, len(text))
        texts.append(text[:at] + random.choice(["", "q"]) + text[at:])
    rows = remove_repeats(documents(texts).repartition(5), parts=3).orderBy("doc_id").collect()
    assert [(bytes(r.repeats.kept or b""), r.repeats.n_spans) for r in rows] == brute(texts)
    assert [r.repeats.n_bytes for r in rows] == [len((t or "").encode()) for t in texts] and rows[0].repeats.kept is None


def test_repeated_rows_are_one_document_and_empty_ones_go(documents):
    text = "".join(random.Random(1).choices("abcdef é", k=500))
    table = documents([text, text + "tail", text, None])
    kept = keep_first_copies(table.union(table.limit(1)))
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [
        (0, text, 500), (0, text, 500), (1, "tail", 4), (3, None, 0)]
    assert keep_first_copies(table.limit(0)).count() == 0


def test_cuts_fall_between_characters_and_replacement_characters_stay(documents):
    text = "".join(random.Random(4).choices("ab漢é\ufffd", k=400))
    assert [r.text for r in keep_first_copies(documents([text, "\ufffd漢" + text[1:] + "漢\ufffd"])).orderBy("doc_id").collect()] == [
        text, "\ufffd漢漢\ufffd"]
    # The second text shares the last two bytes of its first character, as both characters end alike.
    shared = "".join(random.Random(5).choices("abcdefgh", k=150))
    kept = keep_first_copies(documents(["\u4e00" + shared, "\u5e00" + shared + "z"])).orderBy("doc_id").collect()
    assert [r.text for r in kept] == ["\u4e00" + shared, "z"]


def test_columns_named_like_its_own_stay(documents):
    text = "".join(random.Random(1).choices("abcdef é", k=300))
    names = ("span_id", "span_digest", "repeats", "repeats_id", "aside_0", "start")
    kept = keep_first_copies(documents([text, text + "tail"], **{n: F.lit(n) for n in names})).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [text, "tail"] and all(r[n] == n for r in kept for n in names)


def test_a_run_holds_a_passage_once_however_many_texts_have_it():
    draw = random.Random(2)
    passage, none = draw.randbytes(300), repeats.common_table([])
    runs = list(repeats._sorted_runs([(i, 0, 0, passage) for i in range(500)], 3, none))
    merged = [repeats._unpack(run, **repeats._RUN_KINDS) for _, run, _ in runs if run]
    assert sum(len(r["at"]) for r in merged) == len(repeats.anchors(np.frombuffer(passage, np.uint8), np.array([300]), none)[0])
    assert all(set(r["ids"]) == {0} for r in merged)


def test_common_phrases_are_anchors_only_where_nothing_rarer_stands():
    draw = random.Random(3)
    phrase = min((draw.randbytes(40) for _ in range(200)), key=lambda p: repeats._hashes(np.frombuffer(p, np.uint8)).min())
    text = np.frombuffer(b"".join(draw.randbytes(60) + phrase for _ in range(200)), np.uint8)
    ends, none = np.array([len(text)]), repeats.common_table([])
    hashes, n = np.unique(repeats.anchors(text, ends, none)[1], return_counts=True)
    assert n.max() > 50
    found = repeats.anchors(text, ends, repeats.common_table(hashes[n > 5].view(np.int64).tolist()))
    assert not np.isin(found[1], hashes[n > 5]).any()
    assert (found[3] - found[2] + 1).sum() == len(text) - 99  # each string still has one anchor


def test_common_passages_and_phrases_go_like_any_other(documents, monkeypatch):
    monkeypatch.setattr(repeats, "_SAMPLE", 1.0)
    monkeypatch.setattr(repeats, "_COMMON", 5)
    draw = random.Random(5)
    some = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, phrase = some(230), some(60)
    texts = [some(draw.randint(0, 90)) + draw.choice([passage, phrase, phrase + some(20) + phrase, passage[:120] + phrase]) + some(50)
             for _ in range(150)]
    table = documents(texts)
    assert repeats.common_anchors(table.selectExpr("CAST(text AS binary) AS body"))
    rows = remove_repeats(table.union(table.limit(40)).repartition(6), parts=3).distinct().orderBy("doc_id").collect()
    assert [(bytes(r.repeats.kept), r.repeats.n_spans) for r in rows] == brute(texts)


def test_strings_across_the_parts_of_a_long_text_go(documents):
    draw = random.Random(6)
    long = "".join(draw.choices("abcdefgh ", k=repeats._SLICE + 3000))
    texts = [long, long[repeats._SLICE - 150:][:400], "q" + long[repeats._SLICE - 99:][:199] + "q"]
    rows = remove_repeats(documents(texts), parts=3).orderBy("doc_id").collect()
    assert [(bytes(r.repeats.kept), r.repeats.n_spans) for r in rows] == brute(texts)


def test_texts_are_cut_once(documents, tmp_path):
    documents(["a", "b"]).write.parquet(f"{tmp_path}/texts")
    kept = keep_first_copies(documents([]).sparkSession.read.parquet(f"{tmp_path}/texts"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # to pack the texts, and to cut them
