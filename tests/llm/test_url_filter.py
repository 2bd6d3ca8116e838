"""Tests for URL parsing, rule matching and the template tree. All URLs are synthetic."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import with_conflicting_columns
from tests.samples import make_df
from tiffinlake.llm.queries import URL_RULES
from tiffinlake.llm.url_filter import TemplateTreeConfig, classify_urls, looks_like_spam

LONG_PATH = "/a" * 20_000
URL_PARSE_CASES = [
    (
        "http://M.Example.NET/en/1?q=/de/#x",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    (
        "https://a.example.com/de/x\ny#z",
        "a.example.com",
        "/de/x\ny",
        "example.com/de/",
        "block",
    ),
    ("x://É.ORG/fr/?u=http://b.net/", "É.org", "/fr/", "org/fr/", "allow"),
    ("https://a.net?x=/", "a.net", "", None, "allow"),
    ("https://a.net:80/", "a.net:80", "/", None, "allow"),
    ("https://planet/", "planet", "/", None, "allow"),
    (f"https://a.io{LONG_PATH}", "a.io", LONG_PATH, None, "allow"),
    *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/", "://")],
]


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "url string, is_spam boolean"))


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = pages(spark, [(url, None) for url, *_ in URL_PARSE_CASES])
    classified_df = classify_urls(
        pages_df, "is_spam", URL_RULES, tree=TemplateTreeConfig(max_depth=2)
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), URL_PARSE_CASES
    )


def test_template_tree_pools_labels_only_across_similar_branches(spark):
    names = [a + b for a in "ghijk" for b in "lmnop"]
    labelled = [(f"a.io/user/{name}/offer-{n}", True) for n, name in enumerate(names)]
    labelled += [(f"a.io/user/{name}/posts", False) for name in names]
    labelled += [
        (f"a.io/{segment}/{n}", n == 0)
        for segment in ("news", "blog")
        for n in range(20)
    ]
    labelled += [
        (f"b.io/{segment}/{n}", True) for segment in ("win", "bet") for n in range(9)
    ]
    labelled += [("c.io/only/1", True), *((f"b.io/help/{n}", False) for n in range(9))]
    expected = {
        "a.io/user/newcomer/offer-77": ("/user/{*}/offer-{n}", "block"),
        "a.io/user/newcomer/posts": ("/user/{*}/posts", "allow"),
        "a.io/blog/99": ("/{good}/{n}", "allow"),
        "b.io/bet/99": ("/{bad}/{n}", "block"),
        "b.io/help/99": ("/help/{n}", "allow"),
        "c.io/only/2": ("/only/{n}", "allow"),
        "d.io/win/0123456789abcdef0123": ("/win/{id}", "allow"),
    }
    labels = dict(labelled) | dict.fromkeys(expected)
    rows = [(f"https://{url}", label) for url, label in labels.items()]
    unlabelled = (
        classify_urls(pages(spark, rows), "is_spam")
        .where(F.isnull("is_spam"))
        .collect()
    )
    assert {
        row.host + row.path: (row.template, row.verdict) for row in unlabelled
    } == expected


def test_spam_heuristics_assign_weak_labels(spark):
    rows = [
        ("http://free-bets.example.com/", None, True),
        ("http://alphabets.example.com/", None, None),
        (
            "http://example.com/casino",
            "<script>1+1;</script><p>Plain words, 4 you.</p>",
            False,
        ),
        ("http://example.com/", "<p>buy$$$ now!!! ###</p>", True),
        (None, "", True),
    ]
    df = make_df(spark, rows, "url string, html string, expected boolean")
    assert_same_rows(df.withColumn("expected", looks_like_spam("url", "html")), rows)


def test_handles_empty_input(spark):
    assert classify_urls(pages(spark, []), "is_spam", URL_RULES).collect() == []
