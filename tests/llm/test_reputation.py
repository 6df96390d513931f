from silvertide.llm.reputation import RULES, judge_urls

URLS = ["http://A.Example.net/en/x", "https://b.example.net/de/1?q#f", "http://example.com/de/", "x://org/fr/a", "http://x.co.uk",
        "http://notnet/", None, "", "no scheme/", "http://", "http://h?q://z/", "http://h/p\nq#r", "http://u.org/fr", "http://É.net/a://b/"]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string")
    outcomes = spark.createDataFrame([], "url string, bad boolean")
    rows = {r.page_id: r for r in judge_urls(pages, outcomes).collect()}
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
        fitting = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == (RULES[rule] if rule else "allow")


def test_unknown_hosts_are_judged_by_their_domain(spark):
    seen = [(f"http://h{i}.bad.com/{n}", True) for i in range(20) for n in range(20)]
    seen += [(f"http://h{i}.good{i % 9}.com/{n}", False) for i in range(90) for n in range(20)] + [(None, True), ("http://x.bad.com", None)]
    outcomes = spark.createDataFrame(seen, "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://new.bad.com/"), (2, "http://new.good1.com/"), (3, "http://h1.bad.com/"), (4, "http://new.com/")],
                                  "page_id int, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, outcomes).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "block", 4: "allow"}
