"""Test that budgets are allocated by weight and each leaf samples a prefix of its shuffled epochs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tallyframe.llm import queries, recipe
from tallyframe.llm.mixing import Level, allocate_quotas, sample_mixture
from tests.llm.corpus import records, read_stored_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, physical_plan, rows_of

LEAVES_SCHEMA = "path array<string>, weights array<double>, supply bigint"
DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_quotas(spark, leaves, budget, max_epochs=1.0):
    rows = rows_of(
        allocate_quotas(make_df(spark, leaves, LEAVES_SCHEMA), budget, max_epochs)
    )
    return {path[-1]: quota for path, *_, quota in rows}


@pytest.mark.parametrize(
    ("second_supply", "expected"),
    [
        (1_000, {"a1": 10, "a2": 190, "b1": 50, "b2": 150, "off": 0}),
        (30, {"a1": 10, "a2": 30, "b1": 90, "b2": 270, "off": 0}),
    ],
)
def test_redistributes_shortfall_to_siblings_first(spark, second_supply, expected):
    leaves = [(["a", "a1"], [1.0, 1.0], 10), (["a", "a2"], [1.0, 1.0], second_supply)]
    leaves += [([None, "b1"], [1.0, 1.0], 1_000), ([None, "b2"], [1.0, 3.0], 1_000)]
    assert (
        compute_quotas(spark, [*leaves, (["c", "off"], [0.0, 1.0], 1_000)], 400)
        == expected
    )


@pytest.mark.parametrize("budget", [0, 997, 20_001, 10**15])
def test_quotas_sum_to_budget_capped_by_max_epochs(spark, budget):
    rng = random.Random(1)
    leaves = [
        (
            [str(n % 3), str(n % 2), str(n)],
            [n % 3 + 0.1, n % 2 + 0.7, rng.random()],
            n * n,
        )
        for n in range(1, 40)
    ]
    quotas = compute_quotas(spark, leaves, budget, 1.5)
    capacities = {path[-1]: int(1.5 * supply) for path, _, supply in leaves}
    assert sum(quotas.values()) == min(budget, sum(capacities.values()))
    assert all(0 <= quotas[name] <= capacity for name, capacity in capacities.items())


def test_each_leaf_samples_seeded_prefix_closest_to_quota(spark):
    rows = [
        (doc_id, "word " * (doc_id % 9 + 1), "hot" if doc_id % 10 else None)
        for doc_id in range(600)
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    levels = [Level.weighted("source", {"hot": 3})]
    sequences, expected = defaultdict(list), []
    for row in records(sample_mixture(docs, levels, budget=10**9, max_epochs=3)):
        sequences[row["source"]].append(
            (row["epoch"], row["epoch_order"], row["doc_id"])
        )
    assert len(sequences["hot"]) == 3 * 540
    for source, remaining_quota in {"hot": 2_250, None: 750}.items():
        for epoch, _, doc_id in sorted(sequences[source]):
            num_tokens = doc_id % 9 + 1
            if 2 * remaining_quota >= num_tokens:
                expected.append((doc_id, epoch))
            remaining_quota -= num_tokens

    def sample_docs(df, seed=42):
        return sample_mixture(df, levels, budget=3_000, max_epochs=3, seed=seed).select(
            "doc_id", "epoch"
        )

    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_same_rows(sample_docs(docs.repartition(5)), expected)
    assert set(rows_of(sample_docs(docs, seed=1))) != set(expected)


def test_source_mixture_meets_budget_without_python_udfs(spark, medium_data):
    available_tokens = Counter()
    sampled_tokens = Counter()
    for source, text in read_stored_rows(medium_data, "documents", "source", "text"):
        available_tokens[source] += len(text.encode().split())
    mixture = queries.source_mixture(spark, medium_data)
    for row in records(mixture):
        sampled_tokens[row["domain"]] += row["n_tokens"]
    assert sampled_tokens.total() == pytest.approx(
        recipe.BUDGET_SHARE * available_tokens.total(), rel=0.03
    )
    assert (
        sampled_tokens["encyclopedia"] == recipe.MAX_EPOCHS * available_tokens["src11"]
    )
    assert sampled_tokens["web"] / sampled_tokens["news"] == pytest.approx(
        0.45 / 0.2, rel=0.15
    )
    assert not any(
        keyword in physical_plan(mixture) for keyword in ("Python", "hashpartitioning")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a b", None)] * 2 + [
        (1, None, "s"),
        (2, " ", "s"),
        (3, "w " * 100_000, "s"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "path", "epoch", "weights", "place"
    )
    mixture = sample_mixture(docs, [Level.weighted("source", {})])
    actual = mixture.select("doc_id", "epoch", "path", "plan")
    assert_same_rows(
        actual, [(doc_id, 0, "mine", "mine") for doc_id in (None, None, 3)]
    )


@pytest.mark.parametrize(("budget", "drawn"), [(250, 25), (254, 25), (255, 26)])
def test_reads_token_counts_from_column(spark, budget, drawn):
    docs = spark.range(100).select("id", when(col("id") > 9, 10).alias("size"))
    levels = [Level(lit("all"), lit(1))]
    mixture = sample_mixture(
        docs, levels, budget=budget, tokens="size", identity=["id"]
    )
    assert [size for _, size, *_ in rows_of(mixture)] == [10] * drawn


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            sample_mixture(
                make_df(spark, [], DOCS_SCHEMA), [Level.weighted("source", {})]
            )
        )
        == []
    )
