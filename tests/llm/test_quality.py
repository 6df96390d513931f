import re
from collections import Counter

from pyspark.sql import functions as F

from silvertide.llm.quality import MEASURES, judge, keep_good, measure
from tests.llm.conftest import ODD


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)),
            len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}))


def test_measures_match_a_plain_count(documents):
    texts = ODD + ["a b c d a b c", "a b c a b c a b", "x\nx\n\n \nx\r\nx ", "# a|b <c> 👍 %", "q w e r t y " * 9 + "u"]
    rows = measure(documents(texts), "found").orderBy("doc_id").collect()
    assert [tuple(r.found[name] for name in MEASURES) for r in rows] == [brute(t) for t in texts]


def test_soft_failures_count_on_hosts_with_a_record(documents):
    good = " ".join(f"word{i}" for i in range(60))
    marked = good + " #" * 20
    hosts = F.when(F.col("doc_id") < 100, "tidy").otherwise("junk")
    table = documents([good] * 99 + [marked] + [marked] * 50 + [good] * 50 + ["short"], source=hosts)
    verdicts = {r.doc_id: r.kept for r in judge(measure(table)).collect()}
    assert verdicts[0] and verdicts[99] and not verdicts[100] and verdicts[150] and not verdicts[200]
    kept = keep_good(table)
    assert kept.columns == table.columns and kept.count() == 150 and kept.filter("kept = 1").count() == 150
    assert keep_good(table.limit(0)).count() == 0
    assert keep_good(table.withColumn("source", F.lit(None).cast("string"))).count() == 149


def test_a_hosts_record_sets_how_strong_a_soft_sign_must_be(documents):
    lines = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(4)]
    good, symbols = "\n".join(lines), "\n".join(lines) + " #" * 120
    repeated = "\n".join([*lines, "a line", "a line", "a line"])  # 2 of 7 lines: within the limit
    listed = "\n".join([*lines[:2], "a line", "a line", "a line"])  # 2 of 5: beyond it
    texts, hosts = [], []
    for host, counts in {"one": (90, 6, 1, 20), "two": (90, 6, 1, 20), "junk": (10, 15, 1, 0), "short": (0, 0, 0, 3)}.items():
        for text, n in zip((good, symbols, listed, "short"), counts):
            texts += [text] * n
            hosts += [host] * n
    texts.append(repeated), hosts.append("junk")
    table = documents(texts, source=F.get(F.array(*map(F.lit, hosts)), F.col("doc_id").cast("int")))
    kept = {(hosts[r.doc_id], texts[r.doc_id]): r.kept for r in judge(measure(table)).collect()}
    assert kept == {(h, t): t in (good, repeated) or t == listed and h != "junk" for h, t in zip(hosts, texts)}


def test_columns_named_like_its_own_stay(documents):
    names = ("quality", "quality_words", "quality_host", "quality_measures", "host_rate", "base_failed")
    text = " ".join(f"word{i}" for i in range(60))
    kept = keep_good(documents([text, "short"], **{n: F.lit(n) for n in names})).collect()
    assert [[r.doc_id, *(r[n] for n in names)] for r in kept] == [[0, *names]]
