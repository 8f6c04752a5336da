import re

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from areal.llm.queries import SUSPECT_WORDS, URL_RULES, url_verdicts
from areal.llm.url_filter import classify_urls
from tests.support.compare import assert_same_rows, index_by_key


@pytest.fixture(scope="module")
def rules(spark):
    extra_rules = [
        (None, "/", "block"),
        ("org", "/tie", "allow"),
        ("org", "/tie", "block"),
        URL_RULES[0],
    ]
    return spark.createDataFrame(
        [*URL_RULES, *extra_rules], "host string, path string, verdict string"
    )


def test_applies_rules_to_edge_case_urls(table, rules):
    deep_path = "/a" * 5000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/?x",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/#a/b",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        (
            "://net/es/\nx://example.com/",
            "net",
            "/es/\nx://example.com/",
            "net/es/",
            "block",
        ),
        ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
        ("http://example.org/tie", "example.org", "/tie", "org/tie", "block"),
        (f"http://example.org{deep_path}", "example.org", deep_path, None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result_df = classify_urls(
        table([(page_id, case[0]) for page_id, case in pages], "page_id", "url"), rules
    )
    columns = result_df.columns[:5]
    expected = [
        dict(zip(columns, (page_id, *case[1:]), strict=True)) for page_id, case in pages
    ]
    assert_same_rows(result_df.select(*columns), expected)
    assert classify_urls(table([], "page_id", "url"), rules).count() == 0


def test_single_host_with_large_and_empty_rule_sets(spark, table, rules):
    host_rules_df = spark.range(200_000).select(
        lit("example.org").alias("host"),
        format_string("/watch/%d", "id").alias("path"),
        when(col("id") % 2 == 0, "allow").otherwise("block").alias("verdict"),
    )
    page_ids = range(1, 400_000, 399)
    pages_df = table(
        [(n, f"http://m.example.org/watch/{n}/x") for n in page_ids], "page_id", "url"
    )
    longest_prefixes = {n: n if n < 200_000 else n // 10 for n in page_ids}
    expected = [
        (n, f"example.org/watch/{rule_id}", "block" if rule_id % 2 else "allow")
        for n, rule_id in longest_prefixes.items()
    ]
    result_df = classify_urls(pages_df, host_rules_df).select(
        "page_id", "rule", "verdict"
    )
    assert sorted(result_df.collect()) == expected
    unmatched_counts_df = (
        classify_urls(pages_df, rules.limit(0)).groupBy("rule", "verdict").count()
    )
    assert unmatched_counts_df.collect() == [(None, "allow", len(page_ids))]


def test_labels_propagate_to_pages_with_same_template(table, rules):
    slugs = [f"{a}{b}x" for a in "klmn" for b in "pqrst"]
    urls = []
    for section, label in (
        ("tag", "bad"),
        ("search", "bad"),
        ("news", "good"),
        ("new", ""),
    ):
        urls += [f"http://a.example.org/{section}/{slug}/p7?{label}" for slug in slugs]
        urls.append(f"http://a.example.org/{section}/unseen/p123")
    urls += ["http://b.example.org/tag/unseen/p1", "http://b.example.org/once?bad"]
    is_bad = when(col("url").endswith("bad"), True).when(
        col("url").endswith("good"), False
    )
    result_df = classify_urls(
        table(list(enumerate(urls)), "page_id", "url"), rules, is_bad
    )

    rows = index_by_key(result_df, "path")
    assert {
        path: (row["template"], row["verdict"], round(row["purity"], 3))
        for path, row in rows.items()
        if not path.endswith("p7")
    } == {
        "/tag/unseen/p123": ("/{search..tag}/*/p{n}", "block", 0.918),
        "/search/unseen/p123": ("/{search..tag}/*/p{n}", "block", 0.918),
        "/news/unseen/p123": ("/news/*/p{n}", "allow", 0.017),
        "/new/unseen/p123": ("/new/*/p{n}", "allow", 0.1),
        "/tag/unseen/p1": ("/tag/unseen/p{n}", "allow", 0.1),
        "/once": ("/once", "allow", 0.28),
    }


def test_paths_diverging_at_any_depth_are_classified_separately(table, rules):
    urls, expected = [], {}
    for host, prefix in (
        ("a.example.org", "/a/b/c/d/e/f"),
        ("b.example.org", "/g" * 300),
    ):
        for section, label, verdict in (
            ("casino", "bad", "block"),
            ("news", "good", "allow"),
        ):
            urls += [
                f"http://{host}{prefix}/{section}/{slug}?{label}"
                for slug in "klmnopqrst"
            ]
            urls.append(f"http://{host}{prefix}/{section}/unseen")
            expected[f"{prefix}/{section}/unseen"] = (f"{prefix}/{section}/*", verdict)
    is_bad = when(col("url").endswith("bad"), True).when(
        col("url").endswith("good"), False
    )
    rows = index_by_key(
        classify_urls(table(list(enumerate(urls)), "page_id", "url"), rules, is_bad),
        "path",
    )
    assert {
        path: (rows[path]["template"], rows[path]["verdict"]) for path in expected
    } == expected


def test_url_verdicts_match_reference_on_corpus(spark, large_corpus):
    rows = index_by_key(url_verdicts(spark, large_corpus.path), "page_id")
    suspect_verdicts = []
    for page_id, url in large_corpus.rows("pages", "page_id", "url"):
        row, (host, path) = (
            rows.pop(page_id),
            re.search("://([^/?#]*)([^?#]*)", url).groups(),
        )
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        rule, verdict = max(
            matching_rules, key=lambda pair: len(pair[0]), default=(None, "allow")
        )
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        if rule or set(re.findall("[a-z]+", url)).isdisjoint(SUSPECT_WORDS):
            assert row["verdict"] == verdict
        else:
            suspect_verdicts.append(row["verdict"])
    assert not rows and suspect_verdicts.count("block") > 0
