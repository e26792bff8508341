"""Test ML models against brute-force results or on held-out data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from tallyframe.models import factorization, itemsets, recommendations
from tallyframe.models.regression import fit_additive_model
from tallyframe.models.segments import assign_segments
from tallyframe.operators import joins
from tallyframe.operators.sampling import assign_splits
from tallyframe.plans import learning
from tallyframe.session import scoped_settings
from tallyframe.sources.tables import read_table
from tests.awkward_tables import write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows_of,
    run_sql,
    shuffled_bytes,
)

PAID_LINES_FILTER = "quantity > 0 AND unit_price > 0 AND isfinite(unit_price)"


@pytest.fixture(params=["small_data", "medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


class TestItemsets:
    def test_matches_brute_force_across_blocks_and_broadcast_batches(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(itemsets, "ROWS_PER_BLOCK", 300)
        monkeypatch.setattr(itemsets, "SETS_PER_BROADCAST", 200)
        rng = random.Random(9)
        baskets = [rng.choices(range(12), k=rng.randrange(1, 9)) for _ in range(600)]
        counts = Counter(
            subset
            for basket in baskets
            for size in range(1, 5)
            for subset in combinations(sorted(set(basket)), size)
        )
        expected = [
            (items, len(items), n, n / 600) for items, n in counts.items() if n >= 12
        ]
        assert {row[1] for row in expected} == {1, 2, 3, 4}
        rows = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        df = make_df(spark, [*rows, (None, 1), (-1, None)], "invoice int, product int")
        limits = {"min_support": 0.02, "max_size": 4}
        itemsets_df = itemsets.frequent_itemsets(df, "invoice", "product", **limits)
        assert_same_rows(itemsets_df, expected)

    def test_large_basket_is_not_truncated(self, spark):
        large_basket_df = spark.range(200_000).selectExpr(
            "0L AS invoice", "id AS product"
        )
        rows = [
            (invoice, product) for invoice in range(1, 5) for product in (0, 199_999)
        ]
        df = large_basket_df.union(
            make_df(spark, rows, "invoice bigint, product bigint")
        )
        expected = [
            ((0,), 1, 5, 1.0),
            ((199_999,), 1, 5, 1.0),
            ((0, 199_999), 2, 5, 1.0),
        ]
        assert_same_rows(itemsets.frequent_itemsets(df, "invoice", "product"), expected)


class TestPrediction:
    def test_held_out_error_is_within_tolerance_of_linear_baseline(self, spark, data):
        lines_pdf = run_sql(
            data, f"SELECT line_id, unit_price FROM day_lines WHERE {PAID_LINES_FILTER}"
        ).to_pandas()
        predictions_pdf = (
            learning.quantity_prediction(spark, data).toArrow().to_pandas()
        )
        assert sorted(predictions_pdf.line_id) == sorted(lines_pdf.line_id)
        assert np.isfinite(predictions_pdf.predicted_log_quantity).all()
        merged_pdf = predictions_pdf.merge(lines_pdf)
        is_held_out = merged_pdf.held_out
        x = np.log(merged_pdf.unit_price)
        y = np.log(merged_pdf.quantity)
        assert abs(is_held_out.sum() - len(merged_pdf) / 4) <= 2.5 * np.sqrt(
            len(merged_pdf)
        )
        baseline = np.polyval(np.polyfit(x[~is_held_out], y[~is_held_out], 1), x)
        error = np.linalg.norm((merged_pdf.predicted_log_quantity - y)[is_held_out])
        assert error <= 1.05 * np.linalg.norm((baseline - y)[is_held_out])

    def test_held_out_labels_do_not_leak_into_predictions(
        self, spark, small_data, tmp_path
    ):
        before_df = learning.quantity_prediction(spark, small_data)
        held_out_ids = {row[0] for row in rows_of(before_df.where("held_out"))}
        lines = rows_of(run_sql(small_data, "FROM day_lines"))
        modified_lines = [
            (*row[:5], 999, *row[6:]) if row[0] in held_out_ids else row
            for row in lines
        ]
        write_table(tmp_path, "day_lines", modified_lines)
        after_df = learning.quantity_prediction(spark, str(tmp_path))
        assert_same_rows(after_df.drop("quantity"), before_df.drop("quantity"))

    def test_predicts_mean_for_constant_feature_and_unseen_category(self, spark):
        schema = "price double, units double, shop string"
        train_df = make_df(
            spark, [(0.1, 1.0, "a"), (0.1, 3.0, None), (0.1, None, "a")], schema
        )
        model = fit_additive_model(train_df, "units", "price", ["shop"])
        predictions_df = model.predict(make_df(spark, [(9.0, None, "new")], schema))
        assert rows_of(predictions_df) == [(9.0, None, "new", 2.0)]


class TestSegments:
    def test_customer_segments_are_compact(self, spark, data):
        segments_df = learning.customer_segments(spark, data)
        assert_matches_sql(
            segments_df.drop("segment"),
            data,
            "SELECT customer_id, count(*) AS line_count, avg(quantity) AS avg_quantity, "
            f"avg(unit_price) AS avg_price FROM invoice_lines WHERE {PAID_LINES_FILTER} "
            "AND customer_id IS NOT NULL GROUP BY customer_id",
        )
        rows = rows_of(segments_df)
        points, segments = np.log([row[1:4] for row in rows]), np.array(
            [row[4] for row in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            squared_distances[range(len(rows)), segments].sum()
            <= 0.55 * (points**2).sum()
        )
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9

    @pytest.mark.parametrize("different", [1, 3, 5])
    def test_segment_count_matches_distinct_points_up_to_k(self, spark, different):
        df = spark.range(2000).select(least("id", lit(different - 1)).alias("value"))
        assignments = rows_of(
            assign_segments(df, [col("value"), lit(0.1)], 5).distinct()
        )
        assert (
            len(assignments)
            == len({segment for _, segment in assignments})
            == different
        )

    def test_rare_points_get_own_segments_in_skewed_data(self, spark):
        values = [0.0] * 3000 + [1e6] * 3000 + [1e4] * 100 + [1e2] * 10 + [1.0]
        df = make_df(spark, [(value,) for value in values], "value double")
        assignments = rows_of(assign_segments(df, [col("value")], 5).distinct())
        assert sorted(segment for _, segment in assignments) == list(range(5))


class TestRecommendations:
    def test_recommends_ranked_unpurchased_products_per_customer(self, spark, data):
        purchases_sql = (
            "SELECT customer_id, stock_code FROM invoice_lines WHERE quantity > 0"
        )
        purchases = {
            pair for pair in rows_of(run_sql(data, purchases_sql)) if None not in pair
        }
        products = {product for _, product in purchases}
        rows = rows_of(learning.product_recommendations(spark, data))
        assert (
            not purchases & {row[:2] for row in rows}
            and {row[1] for row in rows} <= products
        )
        assert len({row[:2] for row in rows}) == len(rows)
        for customer, purchase_count in Counter(
            customer for customer, _ in purchases
        ).items():
            ranked_scores = sorted(row[2:] for row in rows if row[0] == customer)
            assert len(ranked_scores) == min(10, len(products) - purchase_count)
            assert ranked_scores == list(
                enumerate(
                    sorted((score for _, score in ranked_scores), reverse=True), 1
                )
            )

    def test_held_out_recall_beats_popularity_baseline(self, spark, medium_data):
        sales_df = read_table(spark, medium_data, "invoice_lines").where("quantity > 0")
        pairs_df = sales_df.select("customer_id", "stock_code").dropna().distinct()
        splits_df = assign_splits(pairs_df, [0.8, 0.2], keys=pairs_df.columns)
        train, held_out = (
            splits_df.where(col("split_no") == n).drop("split_no") for n in (0, 1)
        )
        recommended_df = recommendations.recommend(train, *pairs_df.columns).select(
            *pairs_df.columns
        )
        train, held_out = set(rows_of(train)), set(rows_of(held_out))
        popular_products = [
            product for product, _ in Counter(p for _, p in sorted(train)).most_common()
        ]
        baseline = {
            (customer, product)
            for customer in {customer for customer, _ in train}
            for product in [p for p in popular_products if (customer, p) not in train][
                :10
            ]
        }
        assert len(held_out & set(rows_of(recommended_df))) > 1.1 * len(
            held_out & baseline
        )

    def test_recommends_products_purchased_by_similar_customers(self, spark, tmp_path):
        def make_line(
            customer: int | None, code: str | None, quantity: int | None = 1
        ) -> tuple:
            return "1", code, None, quantity, None, None, customer, None

        product_groups = [
            [f"{prefix}{number}" for number in range(6)] for prefix in "abcdefghijk🎁"
        ]
        lines = [
            make_line(None, "a0"),
            make_line(1, None),
            make_line(2, "unsold", None),
        ]
        unpurchased = {}
        for customer in range(360):
            preferred_codes = product_groups[customer % 12]
            unpurchased[customer] = preferred_codes[customer // 12 % 6]
            lines += [
                make_line(customer, code)
                for code in preferred_codes
                if code != unpurchased[customer]
            ] * 2
            lines.append(make_line(customer, unpurchased[customer], -1))
        write_table(tmp_path, "invoice_lines", lines)
        recommended_df = learning.product_recommendations(spark, str(tmp_path), count=1)
        assert_same_rows(
            recommended_df.select("customer_id", "stock_code"), unpurchased.items()
        )

    def test_factors_are_unchanged_when_popular_item_spans_batches(
        self, spark, monkeypatch
    ):
        interactions = np.random.default_rng(2).random((300, 12)) < np.linspace(
            1, 0.1, 12
        )
        purchases_df = make_df(
            spark, np.argwhere(interactions).tolist(), "user bigint, item bigint"
        )

        def fit_factors() -> list[np.ndarray]:
            factor_dfs = factorization.factorize(purchases_df, 3, sweeps=2)
            return [
                np.array([features for _, features in sorted(rows_of(df))])
                for df in factor_dfs
            ]

        user_factors, item_factors = expected = fit_factors()
        for mask, factors in zip(interactions, user_factors):
            normal_matrix = item_factors.T @ (
                item_factors * (1 + mask[:, None])
            ) + 0.1 * mask.sum() * np.eye(3)
            assert np.allclose(
                normal_matrix @ factors, 2 * item_factors[mask].sum(axis=0)
            )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        with scoped_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
        ):
            assert all(map(np.allclose, fit_factors(), expected))

    def test_small_blocks_match_reference_als_iteration(self, spark, monkeypatch):
        interactions = np.random.default_rng(3).random((40, 90)) < np.geomspace(
            1, 0.02, 90
        )
        interactions[20] = True
        purchases_df = make_df(
            spark, np.argwhere(interactions).tolist(), "user bigint, item bigint"
        )

        def fit_factors(iterations: int) -> list[np.ndarray]:
            factor_dfs = factorization.factorize(purchases_df, 4, sweeps=iterations)
            return [
                np.array([features for _, features in sorted(rows_of(df))])
                for df in factor_dfs
            ]

        def solve_factors(mask: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
            normal_matrix = fixed_factors.T @ (
                fixed_factors * (1 + mask[:, None])
            ) + 0.1 * mask.sum() * np.eye(4)
            return np.linalg.solve(normal_matrix, 2 * fixed_factors[mask].sum(axis=0))

        monkeypatch.setattr(factorization, "PURCHASES_PER_BLOCK", 70)
        initial_user_factors, _ = fit_factors(0)
        item_factors = np.array(
            [solve_factors(mask, initial_user_factors) for mask in interactions.T]
        )
        user_factors = np.array(
            [solve_factors(mask, item_factors) for mask in interactions]
        )
        with scoped_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
        ):
            assert all(map(np.allclose, fit_factors(1), [user_factors, item_factors]))

    def test_als_iteration_does_not_reshuffle_purchases(self, spark, monkeypatch):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        pairs_df = spark.range(600_000).selectExpr(
            "id DIV 300 AS user", "id % 300 AS item"
        )
        purchases_df = pairs_df.where("xxhash64(user, item) > 0")
        one_iter_bytes = shuffled_bytes(
            spark, lambda: factorization.factorize(purchases_df, 3, sweeps=1)
        )
        two_iter_bytes = shuffled_bytes(
            spark, lambda: factorization.factorize(purchases_df, 3, sweeps=2)
        )
        assert 0 < two_iter_bytes - one_iter_bytes < 3 * purchases_df.count()

    def test_top_k_pruning_matches_exhaustive_scoring(self, spark, monkeypatch):
        monkeypatch.setattr(recommendations, "PRODUCTS_PER_BROADCAST", 400)
        rng = np.random.default_rng(1)
        user_factors = rng.normal(size=(40, 4)).astype("f")
        item_factors = (rng.normal(size=(1000, 4)) * rng.random((1000, 1))).astype("f")
        interactions = rng.random((40, 1000)) < np.linspace(0, 1, 40)[:, None] ** 0.1
        scores = np.where(
            interactions,
            -np.inf,
            user_factors.astype(float) @ item_factors.astype(float).T,
        )
        expected = [
            (user, item, rank, float(scores[user, item]))
            for user in range(40)
            for rank, item in enumerate(np.argsort(-scores[user])[:5].tolist(), start=1)
            if not interactions[user, item]
        ]
        factor_dfs = [
            make_df(spark, enumerate(matrix.tolist()), "id int, features array<float>")
            for matrix in (user_factors, item_factors)
        ]
        purchases_df = make_df(
            spark, np.argwhere(interactions).tolist(), "user int, item int"
        )
        assert_same_rows(
            recommendations.recommend_top_k(*factor_dfs, purchases_df, 5), expected
        )
