from edgeloom.llm.url_filter import judge_urls

PLAIN = {
    None: ("", "", None), "": ("", "", None), "no scheme/en/": ("", "", None), "https://": ("", "", None),
    "https://A.Example.ORG/es/1?x=://b": ("a.example.org", "/es/1", "example.org/es/"),
    "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
    "https://example.org/en/27#top": ("example.org", "/en/27", "org/"), "https://badexample.org/es/": ("badexample.org", "/es/", "org/"),
    "http://org": ("org", "", None), "http://x.com/fr/": ("x.com", "/fr/", "com/fr/"), "http://x.com/FR/": ("x.com", "/FR/", None),
    "http://x.com?/fr/": ("x.com", "", None), "http://x.net/de/": ("x.net", "/de/", None), "x://y.com/de/\nz": ("y.com", "/de/\nz", "com/de/"),
}


def test_host_path_and_longest_rule(spark):
    urls = list(PLAIN)
    pages = spark.createDataFrame([*enumerate(urls), (None, urls[4]), (3, urls[3])], "page_id long, url string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls) + 2
    assert {urls[r.page_id]: (r.host, r.path, r.rule) for r in rows if r.page_id is not None} == PLAIN
    assert all(r.verdict == ("block" if r.rule in ("example.org/es/", "example.org/en/1", "com/de/") else "allow") for r in rows if r.rule)
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_trees_judge_urls_without_a_rule_by_their_looks(spark, rng):
    """Made-up URLs: blocked ones have long paths of digits, and so has half of those to judge."""
    def url(host, bad):
        return f"http://{host}/" + ("/".join(str(rng.randrange(10 ** 9)) for _ in range(5)) if bad else rng.choice(["about", "news", "team"]))

    rows = [(i, url(("bad" if i % 2 else "good") + ".example", i % 2)) for i in range(400)] + [(i, url("other.test", i % 2)) for i in range(400, 600)]
    rules = (("block", "bad.example", "/"), ("allow", "good.example", "/"))
    judged = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert sum(judged[i] == ("block" if i % 2 else "allow") for i in range(400, 600)) >= 195


def test_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
