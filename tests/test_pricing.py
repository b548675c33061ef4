"""Test the price models for held-out accuracy, leakage between folds and edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwash.operators import linear, price_models
from lotwash.operators.baseline import with_baseline_price
from lotwash.operators.cleaning import clean
from lotwash.operators.columns import create_local_frame
from lotwash.operators.folds import with_folds
from lotwash.plans import pricing
from lotwash.plans.common import load_clean_train
from lotwash.sources.tables import TEST, read_edition, read_table
from tests import samples
from tests.compare import assert_same_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_valid_prices(data_dir: str) -> pd.Series:
    prices = (
        pd.read_parquet(f"{data_dir}/train_listings.parquet")
        .set_index("listing_id")
        .price
    )
    return prices[np.isfinite(prices) & (prices > 0)].sort_index()


def test_fit_linear_minimizes_each_loss_on_its_filtered_rows(spark, monkeypatch):
    monkeypatch.setattr(linear, "TOLERANCE", 1e-9)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 2))
    y = 0.5 + x @ [2, -1] + rng.normal(size=600)
    df = create_local_frame(
        spark, np.column_stack([x, y]).tolist(), "a double, b double, y double"
    )
    specs = [
        linear.ModelSpec(linear.SQUARED, "y", ["a", "b"], where="a < 1"),
        linear.ModelSpec(linear.LOGISTIC, "y > 0", ["a", "b"]),
        linear.ModelSpec(linear.SQUARED_HINGE, "y > 0", ["a", "b"]),
        linear.ModelSpec(linear.LOGISTIC, "y > 0", ["a"], where="NULL"),
    ]
    squared, logistic, hinge, empty_fit = linear.fit_linear(df.coalesce(2), specs)
    design = np.column_stack([np.ones(600), x])
    sign = np.sign(y)
    assert np.allclose(
        squared, np.linalg.lstsq(design[x[:, 0] < 1], y[x[:, 0] < 1])[0], atol=1e-3
    )
    margins = sign * (design @ logistic), sign * (design @ hinge)
    slopes = [1 / (1 + np.exp(margins[0])), np.maximum(0, 1 - margins[1])]
    assert np.allclose(
        [design.T @ (sign * slope) / 600 for slope in slopes], 0, atol=1e-4
    )
    assert empty_fit == [0, 0]


@pytest.fixture(scope="module")
def validated(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("validated")
    return pricing.price_cross_validation(spark, small_dir, str(output_dir)), output_dir


def test_model_outperforms_baseline_on_held_out_folds(small_dir, validated):
    rows = to_pandas(validated[0]).set_index("listing_id").sort_index()
    assert rows.price.equals(read_valid_prices(small_dir))
    assert rows.fold_no.value_counts(normalize=True).between(0.15, 0.25).all()
    errors = rows[["predicted_price", "baseline_price"]].sub(rows.price, axis=0).abs()
    assert errors.predicted_price.mean() <= 0.75 * errors.baseline_price.mean()
    report = pd.read_parquet(validated[1] / "fold_errors").sort_values("fold_no")
    assert np.allclose(
        report[["model_mae", "baseline_mae"]], errors.groupby(rows.fold_no).mean()
    )


def test_out_of_fold_predictions_have_no_leakage(spark, small_dir, validated):
    listings_df = with_folds(
        load_clean_train(spark, small_dir).where("price > 0"), "listing_id"
    )
    train_df = listings_df.where("fold_no != 2").drop("fold_no")
    holdout_df = listings_df.where("fold_no = 2").withColumn("price", F.lit(None))
    predictions_df = validated[0].where("fold_no = 2")
    model = price_models.PriceModel.fit(train_df)
    assert_same_rows(
        predictions_df.select("listing_id", "predicted_price"),
        model.predict(holdout_df),
    )
    columns = ["listing_id", "baseline_price"]
    assert_same_rows(
        predictions_df.select(columns),
        with_baseline_price(train_df, holdout_df).select(columns),
    )


def test_both_classifiers_meet_accuracy_threshold(spark, small_dir, tmp_path):
    rows = to_pandas(pricing.price_band_classifiers(spark, small_dir, str(tmp_path)))
    prices = read_valid_prices(small_dir)
    report = pd.read_parquet(tmp_path / "accuracy").set_index("classifier").accuracy
    assert set(rows.classifier) == {"logistic", "support_vector"}
    for classifier, predictions in rows.groupby("classifier"):
        is_expensive = predictions.set_index("listing_id").is_dear.sort_index()
        assert is_expensive.equals(prices > prices.median())
        accuracy = (predictions.is_dear == predictions.predicted_dear).mean()
        assert accuracy >= 0.8 and accuracy == pytest.approx(report[classifier])


def test_submission_is_plausible_and_reproducible(spark, small_dir, tmp_path):
    submission = pricing.price_submission(spark, small_dir, str(tmp_path))
    rows = to_pandas(
        submission.join(pricing.price_median_baseline(spark, small_dir), "listing_id")
    )
    assert rows.price.median() == pytest.approx(
        read_valid_prices(small_dir).median(), rel=0.15
    )
    assert rows.price.rank().corr(rows.predicted_price.rank()) >= 0.45

    written_df = spark.read.csv(f"{tmp_path}/submission", header=True, inferSchema=True)
    assert written_df.columns == ["listing_id", "price"]
    assert_same_rows(written_df, submission)
    test_df = clean(read_table(spark, small_dir, TEST), read_edition(spark, small_dir))
    loaded_model = price_models.PriceModel.load(spark, f"{tmp_path}/model")
    assert sorted(loaded_model.predict(test_df).collect()) == sorted(
        submission.collect()
    )


@pytest.mark.parametrize(
    "prices", [[None], [500.0], [1e-300, 1e300, 7.0, float("inf")]]
)
def test_predictions_are_valid_with_minimal_training_data(spark, tmp_path, prices):
    extremes = {
        "reg_year": float("-inf"),
        "mileage": 1e308,
        "engine_size": float("nan"),
    }
    train = [
        extremes | {"listing_id": i, "price": price} for i, price in enumerate(prices)
    ]
    test = [
        extremes | {"listing_id": 8},
        {"listing_id": 9, "model": "Comet", "mileage": 5.0},
    ]
    data_dir = samples.write_tables(tmp_path, train_listings=train, test_listings=test)
    n_valid = len(read_valid_prices(data_dir))
    submission_prices = to_pandas(pricing.price_submission(spark, data_dir)).price
    cv_prices = to_pandas(
        pricing.price_cross_validation(spark, data_dir)
    ).predicted_price
    assert (len(submission_prices), len(cv_prices)) == (2, n_valid)
    assert all(0 < price < np.inf for price in [*submission_prices, *cv_prices])
    band_predictions = to_pandas(pricing.price_band_classifiers(spark, data_dir))
    assert band_predictions.predicted_dear.count() == 2 * n_valid
