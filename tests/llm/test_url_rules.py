"""Tests for sweep-based URL rule matching against a brute-force reference."""

from __future__ import annotations

import random
import re

from cellarbook.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.compare import rows
from tests.llm.build import get_physical_plan, table

PAGES_SCHEMA = "page_id bigint, url string"


def reference_verdict(
    host: str, path: str, rules: list[tuple[str, str, str]]
) -> tuple[str | None, str]:
    matches = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, ALLOW)


def test_handles_deeply_nested_and_tied_rules_with_skewed_urls(spark):
    rng = random.Random(1)

    def random_site() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/\U0010ffff", k=rng.randint(0, 4)))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_site()) for _ in range(150)]
    rules += [
        (rng.choice([ALLOW, BLOCK]), "deep", "/" + "x" * depth)
        for depth in range(0, 150, 2)
    ]
    sites = (
        [random_site() for _ in range(800)]
        + [("a.ab", "/x/")] * 500
        + [("deep", "/" + "x" * n) for n in range(160)]
    )
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(sites)
        ],
    )
    verdicts_df = apply_url_rules(
        pages, table(spark, "verdict string, host string, path string", rules * 2)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Join|Cartesian", get_physical_plan(verdicts_df)
    )
    assert rows(verdicts_df) == [
        (page_id, *site, *reference_verdict(*site, rules))
        for page_id, site in enumerate(sites)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    expected = {
        "HTTPS://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://É.net?next=http://org/": ("É.net", "", None, "review"),
        "http://x.org": ("x.org", "", "org", BLOCK),
        "file:///net/": ("", "/net/", None, "review"),
        "http://net/" + "long" * 50_000: ("net", "/" + "long" * 50_000, "net/", BLOCK),
        "example.net/en/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    page_ids = [None, *range(1, len(expected))]
    pages = table(
        spark,
        PAGES_SCHEMA,
        list(zip(page_ids, expected)) * 2,
        clashing=["host", "key", "rule", "id"],
    )
    rules = [(BLOCK, "net", "/"), (ALLOW, "EXAMPLE.net", "/en/"), (BLOCK, "org", None)]
    incomplete_rules = [(BLOCK, None, ""), (None, "net", "")]
    verdicts_df = apply_url_rules(
        pages, create_rule_table(spark, rules + incomplete_rules), default="review"
    )
    assert rows(verdicts_df) == [
        (page_id, *expected_values)
        for page_id, expected_values in zip(page_ids, expected.values())
    ]


def test_handles_empty_rules_or_pages(spark):
    pages = table(spark, PAGES_SCHEMA, [(1, "http://a/b")])
    assert rows(apply_url_rules(pages, create_rule_table(spark, []))) == [
        (1, "a", "/b", None, ALLOW)
    ]
    assert (
        rows(
            apply_url_rules(
                table(spark, PAGES_SCHEMA, []),
                create_rule_table(spark, [(BLOCK, "a", "/")]),
            )
        )
        == []
    )
