"""Classify URLs against host and path allowlists and blocklists, without joining the pages."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyframe.functions.columns import bind_once
from tallyframe.llm.bloom_cascade import BloomCascade
from tallyframe.llm.rows import text_or_empty, with_struct_fields
from tallyframe.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path continues up to ``?`` or ``#``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, with ties
    going to the longer host, then to ``block``. If no rule matches, the rule is null and the
    verdict is ``default``.

    The candidate keys of all URLs form the universe of a :class:`BloomCascade`, so the result is
    exact and is a plain projection, unaffected by host skew.

    A null URL, or one without ``://``, has an empty host and path. A rule's null path is treated
    as empty; rules without a host or verdict are ignored. Duplicate rows and rules, and URLs of any
    length, are supported. Existing columns with the output names are replaced, and empty input
    returns an empty result.
    """
    valid_rules = checkpoint(_normalize_rules(rules))
    aggregations = (
        collect_set("labels"),
        collect_set("path_length"),
        collect_set("verdict"),
    )
    label_counts, path_lengths, verdicts = valid_rules.agg(*aggregations).first()
    if not {default, *verdicts} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")

    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = with_struct_fields(
        pages, struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )
    keys = _candidate_keys(sorted(label_counts, reverse=True), path_lengths)
    rule_filter = BloomCascade.build(
        valid_rules.select("key"), parsed.select(explode(keys))
    )
    block_rules = valid_rules.filter(col("verdict") == BLOCK)
    block_filter = BloomCascade.build(
        block_rules.select("key"), valid_rules.select("key")
    )

    def keep_longest(longest: Column, key: Column) -> Column:
        return when(F.length(longest) >= F.length(key), longest).otherwise(key)

    matching_keys = F.filter(keys, rule_filter.contains)
    rule = aggregate(matching_keys, lit(None).cast("string"), keep_longest)
    verdict = when(isnull("rule"), default).when(
        block_filter.contains(col("rule")), BLOCK
    )
    pages_with_rule = with_struct_fields(parsed, struct(rule.alias("rule")))
    return pages_with_rule.withColumn("verdict", verdict.otherwise(ALLOW))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and build each remaining rule's ``key`` from its host and path."""
    host = _ascii_lower(col("host"))
    path = text_or_empty("path")
    verdict = col("verdict")
    is_valid = verdict.isNotNull() & host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return rules.filter(is_valid).select(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        when(verdict.isin(ALLOW, BLOCK), verdict).otherwise("unknown").alias("verdict"),
    )


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Combine every host suffix with every path prefix, limited to the lengths used by rules."""
    counts, lengths = (
        lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    host_suffixes = transform(counts, _host_suffix)
    valid_lengths = F.filter(lengths, lambda length: length <= F.length("path"))

    def build_keys(path_prefixes: Column) -> Column:
        def build_host_keys(host_suffix: Column) -> Column:
            return transform(path_prefixes, lambda prefix: concat(host_suffix, prefix))

        return flatten(transform(array_distinct(host_suffixes), build_host_keys))

    return bind_once(
        transform(valid_lengths, lambda length: left("path", length)), build_keys
    )


def _host_suffix(count: Column) -> Column:
    return call_function("substring_index", col("host"), lit("."), -count)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
