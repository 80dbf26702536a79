"""Validate estimates against exact results, brute-force fits and held-out sales."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from starmart.estimates import queries, sketches
from starmart.estimates.demand import forecast_demand
from starmart.estimates.price_index import like_for_like_index
from starmart.estimates.segments import segment_dealers
from starmart.estimates.unit_price import fit_unit_prices
from tests.comparison import run_sql
from tests.helpers import collect_multiset, make_df, make_sale


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sales(condition, data_dir):
    return run_sql(f"SELECT * FROM sales_data WHERE {condition}", data_dir).to_pylist()


def test_member_estimates_are_close_to_exact_counts(spark, data_dir):
    groups = defaultdict(list)
    for row in query_sales("true", data_dir):
        category = row["model_id"] and row["model_id"].split("-")[0]
        groups[category, False, row["sale_year"]].append(row)
        groups[category, True, None].append(row)

    estimates = queries.approx_active_members(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == dict.fromkeys(groups, 1)
    for estimate in estimates:
        rows = groups[estimate[:3]]
        assert estimate.row_count == len(rows)
        for dimension in ("branch", "dealer"):
            exact_count = len({row[f"{dimension}_id"] for row in rows} - {None})
            assert estimate[f"{dimension}_estimate"] == pytest.approx(
                exact_count, rel=0.05
            )


def test_member_estimates_stay_accurate_at_high_cardinality(spark):
    sales_df = spark.range(300_000).select(
        lit("a").alias("model_id"),
        (col("id") % 3).alias("sale_year"),
        col("id").cast("string").alias("branch_id"),
        lit(None).cast("string").alias("dealer_id"),
    )
    for row in sketches.estimate_active_members(sales_df).collect():
        assert row.branch_estimate == pytest.approx(row.row_count, rel=0.05)
        assert row.dealer_estimate == 0


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in query_sales("revenue > 0 AND units_sold > 0", data_dir):
        groups[row["product_name"], row["sale_year"]].append(
            row["revenue"] / row["units_sold"]
        )

    estimates = queries.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(groups, 1)
    for estimate in estimates:
        prices = sorted(groups[estimate[:2]])
        assert estimate.row_count == len(prices)
        for value, quantile in zip(estimate[3:], (0.05, 0.5, 0.95), strict=True):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == value
            ]
            rank_error = min(abs(rank - quantile * len(prices)) for rank in ranks)
            assert rank_error <= 0.01 * len(prices) + 1


def test_price_index_matches_full_least_squares_fit(spark, data_dir):
    valid_condition = """model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
        AND sale_year BETWEEN 1970 AND 2099 AND sale_month BETWEEN 1 AND 12"""
    sales_pdf = pd.DataFrame(query_sales(valid_condition, data_dir))
    month_dummies = pd.get_dummies(sales_pdf.sale_year * 100 + sales_pdf.sale_month)
    design_matrix = np.hstack(
        [month_dummies, pd.get_dummies(sales_pdf.model_id)]
    ).astype(float)
    log_prices = np.log(sales_pdf.revenue / sales_pdf.units_sold)
    effects = np.linalg.lstsq(
        design_matrix.T @ design_matrix, design_matrix.T @ log_prices, rcond=1e-12
    )[0]
    base_month = np.argmax(month_dummies.sum())

    index_rows = sorted(queries.like_for_like_price_index(spark, data_dir).collect())
    assert [row.row_count for row in index_rows] == list(month_dummies.sum())
    expected = 100 * np.exp(effects[: len(month_dummies.columns)] - effects[base_month])
    assert [row.price_index for row in index_rows] == pytest.approx(expected, rel=1e-8)


def test_price_index_covers_only_months_linked_by_shared_models(spark):
    prices = [
        ("a", 1, 100),
        ("a", 2, 110),
        ("b", 2, 500),
        ("b", 3, 1000),
        ("c", 3, 1),
        ("d", 4, 9),
    ]
    rows = [
        make_sale(model_id=model, sale_month=month, revenue=price)
        for model, month, price in prices
    ]
    index_by_month = dict(
        collect_multiset(
            like_for_like_index(make_df(spark, rows)), "sale_month", "price_index"
        ).keys()
    )
    assert index_by_month == {
        1: pytest.approx(100 / 1.1),
        2: 100,
        3: pytest.approx(200),
        4: None,
    }


@pytest.mark.parametrize("history_years", [3, 4])
def test_forecast_matches_least_squares_fit(spark, history_years):
    rng = random.Random(8)
    first_year = 2025 - history_years
    monthly_units = [
        rng.choice([0, -3, step + rng.randrange(20)])
        for step in range(12 * history_years)
    ]
    rows = [
        make_sale(
            sale_year=first_year + step // 12,
            sale_month=step % 12 + 1,
            units_sold=units,
        )
        for step, units in enumerate(monthly_units)
        if units
    ]
    rows += [
        make_sale(sale_year=2025),
        make_sale(sale_month=13),
        make_sale(product_name=None),
    ]
    design_matrix = np.array(
        [[step, *np.eye(12)[step % 12]] for step in range(len(monthly_units) + 12)]
    )
    coefficients = np.linalg.lstsq(design_matrix[:-12], monthly_units, rcond=None)[0]

    forecast = sorted(
        forecast_demand(make_df(spark, rows), 2025, history_years).collect()
    )
    assert [row.forecast_units for row in forecast] == pytest.approx(
        design_matrix[-12:] @ coefficients
    )
    assert {row.history_units for row in forecast} == {sum(monthly_units)}


def test_predicted_prices_beat_median_baseline_on_held_out_year(
    spark, larger_sample_dir
):
    condition_prefix = "revenue > 0 AND units_sold > 0 AND sale_year"
    training_pdf = pd.DataFrame(
        query_sales(f"{condition_prefix} < 2024", larger_sample_dir)
    )
    scored_pdf = (
        queries.unit_price_model(spark, larger_sample_dir).toArrow().to_pandas()
    )
    assert len(scored_pdf) == len(
        query_sales(f"{condition_prefix} = 2024", larger_sample_dir)
    )

    def median_relative_error(predicted):
        return np.median(abs(predicted / scored_pdf.revenue_per_unit - 1))

    overall_median = np.median(training_pdf.revenue / training_pdf.units_sold)
    assert (
        median_relative_error(scored_pdf.predicted_price)
        < median_relative_error(overall_median) / 5
    )


def test_price_model_falls_back_for_unknown_ids_and_ignores_outliers_and_future_sales(
    spark,
):
    rows = [make_sale(sale_year=2023, revenue=1000)] * 20 + [
        make_sale(sale_year=2023, revenue=100_000)
    ]
    rows += [
        make_sale(sale_year=0, model_id=None, product_name="Cheap", revenue=10)
    ] * 30
    rows += [make_sale(sale_year=2024, revenue=7)] * 99
    model = fit_unit_prices(make_df(spark, rows), before_year=2024)

    unseen_rows = [
        make_sale(),
        make_sale(model_id="new"),
        make_sale(model_id=None, product_name=None, dealer_id=None),
    ]
    prices = dict(
        collect_multiset(
            model.predict(make_df(spark, unseen_rows)), "model_id", "predicted_price"
        ).keys()
    )
    assert prices == pytest.approx({"Cat-M1": 1000, "new": 1000, None: 10}, rel=0.02)


def test_predicted_price_is_null_without_training_rows(spark):
    sales_df = make_df(spark, [make_sale(sale_year=2024)])
    assert collect_multiset(
        fit_unit_prices(sales_df, 2024).predict(sales_df), "predicted_price"
    ) == {None: 1}


def test_segments_are_compact_and_assign_dealers_to_nearest_centroid(spark, data_dir):
    dealers_pdf = queries.dealer_segments(spark, data_dir).toArrow().to_pandas()
    expected_pdf = run_sql(
        """SELECT dealer_id, count(*), sum(revenue) / sum(units_sold), avg(units_sold)
        FROM sales_data WHERE dealer_id IS NOT NULL AND revenue > 0 AND units_sold > 0
        GROUP BY 1 ORDER BY 1""",
        data_dir,
    ).to_pandas()
    dealers_pdf = dealers_pdf.sort_values("dealer_id", ignore_index=True)
    assert list(dealers_pdf.dealer_id) == list(expected_pdf.dealer_id)
    np.testing.assert_allclose(dealers_pdf.iloc[:, 1:4], expected_pdf.iloc[:, 1:])

    log_features = np.log(dealers_pdf.iloc[:, 1:4])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(dealers_pdf.segment).mean()
    assigned_sq_dist = (
        (scaled_features - centroids.loc[dealers_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [
            ((scaled_features - centroid) ** 2).sum(axis=1)
            for centroid in centroids.to_numpy()
        ],
        0,
    )
    assert set(dealers_pdf.segment) == set(range(5))
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95
    assert assigned_sq_dist.sum() <= 0.6 * (scaled_features**2).to_numpy().sum()


def test_dealers_with_identical_features_share_a_segment(spark):
    sales_df = make_df(
        spark, [make_sale(dealer_id=dealer_id, revenue=7) for dealer_id in "abc"]
    )
    assert collect_multiset(segment_dealers(sales_df), "segment") == {0: 3}


def count_dealer_model_pairs(year_filter, data_dir):
    sold_condition = "dealer_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0"
    rows = query_sales(f"{sold_condition} AND sale_year {year_filter}", data_dir)
    return Counter((row["dealer_id"], row["model_id"]) for row in rows)


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    training_pairs = count_dealer_model_pairs("< 2024", data_dir)
    model_counts = Counter()
    category_counts = Counter()
    dealer_counts = Counter()
    dealer_category_counts = Counter()
    for (dealer, model), count in training_pairs.items():
        model_counts[model] += count
        dealer_counts[dealer] += count
        category_counts[model.split("-")[0]] += count
        dealer_category_counts[dealer, model.split("-")[0]] += count

    def score(dealer, model):
        category = model.split("-")[0]
        prior = 5 * category_counts[category] / category_counts.total()
        category_probability = (dealer_category_counts[dealer, category] + prior) / (
            dealer_counts[dealer] + 5
        )
        return category_probability * model_counts[model] / category_counts[category]

    recommendations = defaultdict(list)
    for row in sorted(queries.dealer_model_recommendations(spark, data_dir).collect()):
        assert (row.dealer_id, row.model_id) not in training_pairs
        assert math.isclose(row.score, score(row.dealer_id, row.model_id))
        recommendations[row.dealer_id].append(row)
    for dealer in dealer_counts:
        scores = [
            score(dealer, model)
            for model in model_counts
            if (dealer, model) not in training_pairs
        ]
        top_scores, rows = sorted(scores, reverse=True)[:5], recommendations[dealer]
        assert [row.score for row in rows] == pytest.approx(top_scores)
        assert [row.suggestion_rank for row in rows] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({row.model_id for row in rows}) == len(top_scores)


def test_recommendations_beat_popularity_baseline_on_held_out_year(
    spark, larger_sample_dir
):
    training_pairs = count_dealer_model_pairs("< 2024", larger_sample_dir)
    held_out_pairs = count_dealer_model_pairs("= 2024", larger_sample_dir)
    dealers_per_model = Counter(model for _, model in training_pairs)
    popular_models = sorted(
        dealers_per_model, key=lambda model: (-dealers_per_model[model], model)
    )
    baseline_pairs = {
        pair
        for dealer in {dealer for dealer, _ in training_pairs}
        for pair in [
            (dealer, model)
            for model in popular_models
            if (dealer, model) not in training_pairs
        ][:5]
    }
    recommendations_df = queries.dealer_model_recommendations(spark, larger_sample_dir)
    recommended_pairs = set(
        collect_multiset(recommendations_df, "dealer_id", "model_id")
    )
    assert len(recommended_pairs & held_out_pairs.keys()) > 2 * len(
        baseline_pairs & held_out_pairs.keys()
    )
