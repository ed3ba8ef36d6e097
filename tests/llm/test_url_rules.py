import pytest

from lendwise.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), (None, "/", "block")]

CASES = {
    "https://www.Example.ORG/es/5?x=/": ("www.example.org", "/es/5", "example.org/es/", "block"),
    "http://example.org/en/148.html#top": ("example.org", "/en/148.html", "example.org/en/1", "block"),
    "http://example.org/en/248": ("example.org", "/en/248", "org/", "allow"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "http://org?a/b": ("org", "", None, "allow"),
    "x://a.b.c.com/de/": ("a.b.c.com", "/de/", "com/de/", "block"),
    "http://a.com/d": ("a.com", "/d", None, "allow"),
    "http://a.net/?u=http://b.org/": ("a.net", "/", None, "allow"),
    "no scheme.org/": ("", "", None, "allow"),
    "http://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://" + "a." * 3000 + "com/de/" + "x" * 9000: ("a." * 3000 + "com", "/de/" + "x" * 9000, "com/de/", "block"),
}


def test_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate([*CASES, *CASES])], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(tuple, judge_urls(pages, rules).collect()))
    assert got == [(k, *want) for k, want in enumerate([*CASES.values(), *CASES.values()])]


@pytest.mark.parametrize("verdict", ["allow", "block"])
def test_without_rules_the_default_holds(spark, verdict):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules, default=verdict).collect()] == [(1, "a.org", "/", None, verdict)]
    assert judge_urls(pages.limit(0), rules).count() == 0
