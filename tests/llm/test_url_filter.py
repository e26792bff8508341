"""The Bloom cascade is exact on its key universe, so URL verdicts match brute-force matching."""

import random

import pytest
from pyspark.sql.functions import col

from tallyframe.llm import bloom_cascade, queries, recipe
from tallyframe.llm.bloom_cascade import BloomCascade
from tallyframe.llm.url_filter import RULE_SCHEMA, classify_urls
from tallyframe.sources.tables import table_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    physical_plan,
    rows_of,
)

# Synthetic test data: each URL with its expected host, path, rule and verdict.
URL_CASES = [
    (
        "https://Blog.EXAMPLE.net/en/1?q=/",
        "blog.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://a.net?to=http://b.net/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("://Ä.ORG/fr/\nx", "Ä.org", "/fr/\nx", "org/fr/", "allow"),
    ("x://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
    *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
]


def test_deeper_levels_eliminate_false_positives(spark):
    universe = spark.range(40_000).select(col("id").cast("string"))
    is_member = col("id").cast("int") % 20 == 0
    cascade = BloomCascade.build(universe.filter(is_member), universe)
    assert len(cascade.levels) > 3 and cascade.bits < 16 * 2_000
    assert universe.filter(cascade.contains(col("id")) != is_member).isEmpty()


def test_build_raises_when_cascade_exceeds_max_bits(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_BITS", 64)
    keys = spark.range(1_000).select(col("id").cast("string"))
    with pytest.raises(ValueError, match="divide the list"):
        BloomCascade.build(keys, keys)


def test_sample_page_verdicts_match_sql_without_join(spark, medium_data):
    result = queries.url_verdicts(spark, medium_data)
    assert not any(
        operator in physical_plan(result) for operator in ("Join", "Exchange", "Python")
    )
    from_clause = f"FROM '{table_path(medium_data, 'pages')}'"
    assert_matches_sql(
        result, medium_data, queries.URL_VERDICTS_SQL.replace("FROM pages", from_clause)
    )


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_df(spark, [row[:1] for row in URL_CASES], "url string"), "HOST", "rule"
    )
    classified = classify_urls(pages, make_df(spark, recipe.URL_RULES, RULE_SCHEMA))
    actual = classified.select("url", "host", "path", "rule", "verdict", "key")
    assert_same_rows(actual, [(*row, "mine") for row in URL_CASES])


def test_many_overlapping_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 3)))
        return host, "/" + "".join(
            rng.choices("xyz/", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(250)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(3_000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=("block", None))[-2:])
        )
    pages = make_df(
        spark, [(f"http://{host}{path}",) for host, path in url_parts], "url string"
    )
    rules_df = make_df(
        spark, [*rules, (None, "a", "/"), ("allow", None, None)], RULE_SCHEMA
    )
    classified = classify_urls(pages, rules_df, default="block")
    assert_same_rows(classified.select("host", "path", "verdict", "rule"), expected)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = make_df(spark, [("x://a/",)], "url string")
    rules = make_df(spark, [], RULE_SCHEMA)
    assert rows_of(classify_urls(pages, rules)) == [("x://a/", "a", "/", None, "allow")]
    assert (
        rows_of(
            classify_urls(pages.limit(0), make_df(spark, recipe.URL_RULES, RULE_SCHEMA))
        )
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, make_df(spark, [("deny", "a", "/")], RULE_SCHEMA))
