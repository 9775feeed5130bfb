"""Verdicts on invented addresses."""

from pyspark.sql import functions as F

from vatio.llm import url_filter
from vatio.llm.jobs import PAGE_RULES

KIND = "page_id bigint, url string, html string"


def judged(spark, urls, rules=PAGE_RULES, html="<p>the garden win shop news free sun</p>"):
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], KIND)
    pages = pages.withColumns({"row": F.lit(1), "word": F.lit("x"), "host": F.lit("x"), "score": F.lit("x")})
    rows = url_filter.judge(pages, rules).orderBy("page_id").collect()
    assert [r["page_id"] for r in rows] == list(range(len(urls)))
    return rows


def test_rules_fit_hosts_below_and_longest_wins(spark):
    cases = {
        "http://A.Example.org/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/123#a": ("example.org", "/en/123", "example.org/en/1", "block"),
        "x://example.org/en/223": ("example.org", "/en/223", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://www.b.com/de/://c": ("www.b.com", "/de/://c", "com/de/", "block"),
        "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://b.com/fr": ("b.com", "/fr", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://org?a=/": ("org", "", None, "allow"),
        "org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://\n/é" + "x" * 100_000: ("\n", "/é" + "x" * 100_000, None, "allow"),
    }
    rows = judged(spark, cases)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(cases.values())
    assert judged(spark, []) == []


def test_joined_names_are_split():
    assert url_filter.split_name("thesunshop", {"the": 500.0, "sun": 50.0, "shop": 40.0, "un": 9.0}, 1000.0) == ["the", "sun", "shop"]
    assert url_filter.split_name("qqqq", {}, 1000.0) == ["qqqq"]


def test_words_of_unwanted_hosts_are_learned(spark):
    good = [f"http://{a}{b}.example.net/news/{i}" for i, (a, b) in enumerate([("garden", "news"), ("sun", "shop"), ("the", "garden")] * 30)]
    bad = [f"http://{a}.example.net/win/{i}" for i, a in enumerate(["casino-win", "winpoker", "free-bets"] * 5)]
    rows = judged(spark, [*good, *bad, "http://thecasinoshop.example.net/", "http://www.example.net/win/win/9", "http://gardensun.example.net/news/"], {})
    verdicts = [r["verdict"] for r in rows]
    assert verdicts == ["allow"] * len(good) + ["block"] * (len(bad) + 2) + ["allow"]
