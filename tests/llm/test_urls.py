import random

import pytest

from jobmart.llm.urls import apply_url_rules, build_rule_table
from tests.compare import assert_same_rows
from tests.llm.corpora import table

PAGES_SCHEMA = "page_id long, url string"


def test_parses_urls_and_applies_matching_rules(spark):
    rules = build_rule_table(
        spark,
        [
            ("allow", "org/"),
            ("block", "Example.org/es/"),
            ("allow", "a.example.org/es/ok"),
        ]
        * 2,
    )
    long_path = "/es/" + "x" * 200_000
    expected = [
        (
            1,
            "HTTP://A.Example.ORG/es/ok?x#y",
            "a.example.org",
            "/es/ok",
            "a.example.org/es/ok",
            "allow",
        ),
        (
            2,
            "http://b.a.example.org/es/",
            "b.a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://b.a.example.org/es/",
            "b.a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (3, "http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (4, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (5, "http://example.org?to=/es/", "example.org", "", None, "allow"),
        (6, "http://example.org.net/es/", "example.org.net", "/es/", None, "allow"),
        (
            7,
            "x://É.net/go://example.org/es/",
            "É.net",
            "/go://example.org/es/",
            None,
            "allow",
        ),
        (
            8,
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        (9, "example.org/es/", "", "", None, "allow"),
        (10, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    result_df = apply_url_rules(
        table(spark, (row[:2] for row in expected), PAGES_SCHEMA), rules
    )
    assert_same_rows(result_df, [(row[0], *row[2:]) for row in expected])


@pytest.mark.parametrize("n_ranges", ["8", "67"])
def test_rule_lookup_matches_brute_force(spark, configure, n_ranges):
    configure("spark.sql.shuffle.partitions", n_ranges)
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "a-b", "ab", "b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(2000)] + [("b.ab.a", "/xy")] * 1000

    def evaluate_rules(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        return host, path, rule, verdict

    pages = table(
        spark, enumerate(f"https://{host}{path}" for host, path in urls), PAGES_SCHEMA
    )
    rules_df = table(spark, rules, "host string, path string, verdict string")
    result_df = apply_url_rules(pages, rules_df, default="block")
    assert_same_rows(
        result_df, [(n, *evaluate_rules(*url)) for n, url in enumerate(urls)]
    )
    partition_counts = (
        result_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 800


def test_ignores_incomplete_rules_and_raises_on_unknown_verdict(spark):
    pages = table(spark, [(1, "x://a.org/b"), (2, None)], PAGES_SCHEMA)
    schema = "host string, path string, verdict string"
    incomplete_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a.org", "/b", None),
        ("org", None, "block"),
    ]
    assert_same_rows(
        apply_url_rules(pages, table(spark, incomplete_rules, schema)).select(
            "page_id", "rule", "verdict"
        ),
        [(1, "org", "block"), (2, None, "allow")],
    )
    assert {
        row.verdict
        for row in apply_url_rules(pages, build_rule_table(spark, [])).collect()
    } == {"allow"}
    with pytest.raises(Exception, match="unknown verdict"):
        apply_url_rules(pages, build_rule_table(spark, [("maybe", "org/")])).collect()
