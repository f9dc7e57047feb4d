"""URL rules, web archives and nearest neighbours on small rows."""

import numpy as np

from lapse.llm import urls, warc


def test_longest_rule_decides(spark):
    cases = {"http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
             "https://EXAMPLE.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
             "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
             "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
             "http://x.com#/de/": ("x.com", "", None, "allow"), "no scheme": ("", "", None, "allow"),
             "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://" + "a." * 3000 + "net/": None}
    rows = [(i, u, "x", "y") for i, u in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id bigint, url string, rule string, digest string")
    got = urls.judge_urls(pages, urls.rule_table(spark)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        want = list(cases.values())[r["page_id"]]
        assert want is None or tuple(r)[1:] == want
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark)).count() == 0
    assert urls.judge_urls(pages, urls.rule_table(spark, [])).where("verdict = 'allow'").count() == len(rows) + 1


def test_rules_equal_trying_each_one(spark):
    rng = np.random.default_rng(4)
    hosts, paths = ["a.b", "b", "x.a.b", "ab", "c.b"], ["/", "/a", "/a/b", "/ab/", "/b"]
    rules = [(h, p, "block" if (i + j) % 2 else "allow") for i, h in enumerate(hosts) for j, p in enumerate(paths)
             if rng.random() < 0.4]
    found = [(rng.choice(["", "x.", "a.", "y.x."]) + rng.choice(hosts), rng.choice(paths) + rng.choice(["", "b/", "/b"]))
             for _ in range(300)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, (h, p) in enumerate(found)], "page_id bigint, url string")
    for r in urls.judge_urls(pages, urls.rule_table(spark, rules)).collect():
        host, path = found[r["page_id"]]
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r["rule"], r["verdict"]) == (max(fits)[3:] if fits else (None, "allow"))


def test_digests_that_share_only_their_prefix_do_not_match(spark, monkeypatch):
    monkeypatch.setattr(urls, "PREFIX_DIGITS", 0)  # every rule becomes a candidate for every expression
    pages = spark.createDataFrame([(1, "http://x.com/de/"), (2, "http://x.net/de/")], "page_id bigint, url string")
    got = {r["page_id"]: r["rule"] for r in urls.judge_urls(pages, urls.rule_table(spark)).collect()}
    assert got == {1: "com/de/", 2: None}


def test_archives_give_back_every_page(spark, scratch):
    table = [(5, "http://a/\r\nb ü", "<p>ä</p>"), (3, None, "<p>ä</p>"), (4, "http://c", None), (9, "http://d", ""),
             (7, "http://e", "x" * 3_000_000), (8, "http://f", "tail")]
    pages = spark.createDataFrame(table, "page_id bigint, url string, html string")
    index = warc.write_bundles(pages, scratch)
    got = {r["page_id"]: r for r in warc.read_bundles(index).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {3: None, 4: None, 5: 3, 7: None, 8: None, 9: 4}
    assert got[5]["payload_bytes"] == 9 and got[5]["record_type"] == "revisit"
    assert got[4]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    place = index.where("page_id = 8").first()
    head, block = warc.read_record(place["bundle"], place["frame"], place["start"], place["size"])
    assert head["WARC-Record-ID"] == "<urn:page:8>" and block.endswith(b"\r\n\r\ntail")
    assert warc.read_bundles(warc.write_bundles(pages.limit(0), scratch + "/none")).count() == 0
