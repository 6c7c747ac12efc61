"""Tests that ML models beat simple baselines on holdout data without data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starload.analytics.segments import FEATURES, segment_dealers
from starload.plans import predictions
from tests.builders import make_sale, make_sales_df
from tests.comparison import to_multiset


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_landing(data_dir):
    return pd.read_parquet(
        f"{data_dir}/landing.parquet", dtype_backend="numpy_nullable"
    )


def copy_with_scaled_column(data_dir, output_dir, condition, column):
    """Copy the landing data to `output_dir`, tripling `column` in rows matching `condition`."""
    landing_pdf = read_landing(data_dir)
    landing_pdf.loc[landing_pdf.eval(condition).fillna(False), column] *= 3
    landing_pdf.to_parquet(output_dir / "landing.parquet")
    return str(output_dir)


def test_revenue_estimates_beat_median_price_baseline(spark, data_dir):
    sales_pdf = read_landing(data_dir).query("units_sold > 0")
    is_estimated = sales_pdf.revenue.isna() | (sales_pdf.sale_day % 5 == 0).fillna(
        False
    )
    train_pdf = sales_pdf[~is_estimated].query("revenue > 0")
    unit_price = train_pdf.revenue / train_pdf.units_sold

    estimates_pdf = predictions.revenue_estimate(spark, data_dir).toPandas()
    assert len(estimates_pdf) == is_estimated.sum()
    holdout_pdf = estimates_pdf.query("revenue > 0")
    median_price = holdout_pdf.model_id.map(
        unit_price.groupby(train_pdf.model_id).median()
    ).fillna(unit_price.median())
    baseline_error = (
        (median_price * holdout_pdf.units_sold / holdout_pdf.revenue - 1).abs().median()
    )
    assert (
        holdout_pdf.predicted_revenue / holdout_pdf.revenue - 1
    ).abs().median() < 0.9 * baseline_error


def test_revenue_estimates_have_no_holdout_leakage(spark, small_dir, tmp_path):
    modified_dir = copy_with_scaled_column(
        small_dir, tmp_path, "sale_day % 5 == 0", "revenue"
    )
    original, modified = (
        sorted(
            row.predicted_revenue
            for row in predictions.revenue_estimate(spark, d).collect()
        )
        for d in (small_dir, modified_dir)
    )
    assert modified == pytest.approx(original)


def test_revenue_estimates_are_finite_and_positive_for_edge_cases(spark, odd_dir):
    estimates = (
        predictions.revenue_estimate(spark, odd_dir).toPandas().predicted_revenue
    )
    assert len(estimates) and np.isfinite(estimates).all() and (estimates > 0).all()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    sales_pdf = read_landing(data_dir).query("units_sold > 0 and 1 <= sale_month <= 12")
    sales_pdf = sales_pdf.assign(
        category=sales_pdf.model_id.str.split("-").str[0]
    ).dropna(subset="category")
    monthly_units = (
        sales_pdf.groupby(["category", "sale_year", "sale_month"])
        .units_sold.sum()
        .to_dict()
    )
    expected = [
        (
            category,
            month,
            *(monthly_units.get((category, year, month), 0) for year in (2025, 2024)),
        )
        for category in sales_pdf.query("2020 <= sale_year <= 2024").category.unique()
        for month in range(1, 13)
    ]
    forecast_df = predictions.category_units_forecast(spark, data_dir)
    assert to_multiset(forecast_df.drop("forecast_units")) == to_multiset(expected)
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.forecast_units >= 0).all()
    predicted_pdf = forecast_pdf[["forecast_units", "prior_units"]]
    errors = predicted_pdf.sub(forecast_pdf.actual_units, axis=0).abs().sum()
    assert errors.forecast_units < 0.9 * errors.prior_units


@pytest.mark.parametrize(
    "job",
    [predictions.category_units_forecast, predictions.dealer_model_recommendations],
)
def test_predictions_have_no_leakage_from_holdout_year(spark, small_dir, tmp_path, job):
    modified_dir = copy_with_scaled_column(
        small_dir, tmp_path, "sale_year == 2025", "sale_year"
    )
    original_df, modified_df = (
        job(spark, d).drop("actual_units") for d in (small_dir, modified_dir)
    )
    assert to_multiset(modified_df) == to_multiset(original_df)


def count_sales_by_split(data_dir):
    sales_pdf = read_landing(data_dir).dropna(
        subset=["dealer_id", "model_id", "sale_year"]
    )
    sales_pdf = sales_pdf.query("units_sold > 0")
    splits = sales_pdf.query("sale_year < 2025"), sales_pdf.query("sale_year >= 2025")
    return [Counter(zip(split.dealer_id, split.model_id)) for split in splits]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_counts, _ = count_sales_by_split(data_dir)
    sales_matrix = pd.Series(train_counts).unstack(fill_value=0)
    categories = [model.split("-")[0] for model in sales_matrix.columns]
    category_totals = sales_matrix.T.groupby(categories).transform("sum").T
    weights = (
        category_totals * sales_matrix.sum() / category_totals.sum()
        + sales_matrix.sum() / train_counts.total()
    )
    scores = weights.div(sales_matrix.sum(axis=1) + 1, axis=0)[sales_matrix == 0]

    recommendations_pdf = predictions.dealer_model_recommendations(
        spark, data_dir
    ).toPandas()
    for dealer, dealer_scores in scores.iterrows():
        dealer_pdf = recommendations_pdf[
            recommendations_pdf.dealer_id == dealer
        ].sort_values("place")
        top_scores = dealer_scores.dropna().nlargest(5)
        assert (
            list(dealer_pdf.place) == list(range(1, len(top_scores) + 1))
            and dealer_pdf.model_id.is_unique
        )
        assert list(dealer_pdf.score) == pytest.approx(list(top_scores))
        assert list(dealer_scores[dealer_pdf.model_id]) == pytest.approx(
            list(top_scores)
        )


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train_counts, holdout_counts = count_sales_by_split(data_dir)
    dealers_per_model = Counter(model for _, model in train_counts)
    popular_models = sorted(
        dealers_per_model, key=lambda model: (-dealers_per_model[model], model)
    )
    baseline = {
        (dealer, model)
        for dealer in {dealer for dealer, _ in train_counts}
        for model in [
            model for model in popular_models if (dealer, model) not in train_counts
        ][:5]
    }
    recommendations = predictions.dealer_model_recommendations(
        spark, data_dir
    ).collect()
    hits = {
        (row.dealer_id, row.model_id) for row in recommendations
    } & holdout_counts.keys()
    assert len(hits) > 2 * len(baseline & holdout_counts.keys())


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def compute_best_inertia(points, num_restarts=200):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    return best_inertia


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales_pdf = read_landing(data_dir).query("revenue > 0 and units_sold > 0")
    by_dealer = sales_pdf.assign(
        log=np.log(sales_pdf.revenue / sales_pdf.units_sold)
    ).groupby("dealer_id")
    expected_features = [
        by_dealer.size(),
        by_dealer.units_sold.mean(),
        np.exp(by_dealer.log.mean()),
    ]
    expected_pdf = pd.concat(expected_features, axis=1)

    dealers_pdf = (
        predictions.dealer_segments(spark, data_dir).toPandas().sort_values("dealer_id")
    )
    features = dealers_pdf[list(FEATURES)].to_numpy()
    assert features == pytest.approx(expected_pdf.to_numpy(float))
    points = (np.log(features) - np.log(features).mean(axis=0)) / np.log(features).std(
        axis=0
    )
    assert set(dealers_pdf.segment) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(
        points, dealers_pdf.segment.to_numpy()
    ) <= 1.1 * compute_best_inertia(points)


@pytest.mark.parametrize("prices", [[100], [100, 900], [100, 101, 10**6, 10**12]])
def test_one_segment_per_distinct_profile_when_at_most_k_profiles(spark, prices):
    dealer_prices = [prices[0]] * 300 + prices
    sales_df = make_sales_df(
        spark,
        *(make_sale(dealer_id=f"D{n}", revenue=p) for n, p in enumerate(dealer_prices)),
    )
    segments = (
        segment_dealers(sales_df)
        .select("typical_price", "segment")
        .distinct()
        .collect()
    )
    assert sorted(row.segment for row in segments) == list(range(len(prices)))


@pytest.mark.parametrize("dealers", [1, 3, 4])
def test_one_segment_per_dealer_when_at_most_k_dealers(spark, dealers):
    dealer_sales = [
        make_sale(dealer_id=f"D{n}", units_sold=n + 1, revenue=10**n)
        for n in range(dealers)
    ]
    sales_df = make_sales_df(
        spark, *(row for n, row in enumerate(dealer_sales) for _ in range(n + 1))
    )
    assert [row.segment for row in sorted(segment_dealers(sales_df).collect())] == list(
        range(dealers)
    )
