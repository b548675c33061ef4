"""Test moment-based feature selection against models fitted directly on the rows."""

import numpy as np
import pandas as pd
import pytest

from lotwash.listings import NUMERIC_COLUMNS, NUMERIC_FEATURES
from lotwash.operators.folds import with_folds
from lotwash.plans.common import raw_train
from lotwash.plans.features import (
    lasso_feature_selection,
    recursive_feature_elimination,
)
from tests import samples
from tests.compare import assert_same_rows


def write_synthetic_listings(directory, noise: float) -> str:
    """Write listings with constant and duplicate features, huge values and some non-finite rows."""
    rng = np.random.default_rng(5)
    a, b, c = rng.normal(size=(3, 200))
    columns = {
        "reg_year": 1e9 + a,
        "mileage": b,
        "previous_owners": b,
        "engine_size": np.full(200, 1.1),
        "paint_score": c,
        "price": 50 * a - 30 * b + noise * rng.normal(size=200),
    }
    pdf = pd.DataFrame(columns).assign(listing_id=range(200))
    pdf.loc[:2, "paint_score"] = [np.nan, np.inf, -np.inf]
    return samples.write_tables(directory, train_listings=pdf.to_dict("records"))


@pytest.fixture(params=["generated", "noisy", "exact"])
def data_dir(request, small_dir, tmp_path) -> str:
    noise = {"noisy": 40, "exact": 0.001}.get(request.param)
    return small_dir if noise is None else write_synthetic_listings(tmp_path, noise)


def read_standardized_data(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    rows = pd.read_parquet(f"{data_dir}/train_listings.parquet")[NUMERIC_COLUMNS]
    rows = rows[np.isfinite(rows).all(axis=1)]
    centered = rows - rows.iloc[0]
    centered -= centered.mean()
    return (centered / centered.std(ddof=0))[NUMERIC_FEATURES].fillna(0), centered.price


def test_recursive_feature_elimination_matches_numpy(spark, data_dir):
    features, price = read_standardized_data(data_dir)
    ranking_df = recursive_feature_elimination(spark, data_dir)
    by_rank = {row.feature_rank: row for row in ranking_df.collect()}
    for rank in range(5, 0, -1):
        coefs = dict(zip(features, np.linalg.lstsq(features, price, rcond=1e-10)[0]))
        weakest = min(
            sorted(coefs, reverse=True), key=lambda name: round(abs(coefs[name]), 9)
        )
        assert (by_rank[rank].feature, by_rank[rank].n_rows) == (weakest, len(price))
        assert by_rank[rank].coefficient == pytest.approx(
            coefs[weakest], rel=1e-7, abs=1e-7
        )
        features = features.drop(columns=weakest)


def test_lasso_satisfies_kkt_conditions_at_selected_alpha(spark, data_dir, tmp_path):
    features, price = read_standardized_data(data_dir)
    fit = lasso_feature_selection(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    (alpha,) = set(fit.alpha)
    weights = fit.set_index("feature").coefficient[features.columns]
    residuals = price - features @ weights
    neg_grad = features.T @ residuals / len(price)
    assert alpha > 0 and (fit.selected == (fit.coefficient != 0)).all()
    assert np.allclose(
        neg_grad[weights != 0], alpha * np.sign(weights[weights != 0]), atol=1e-5
    )
    assert (neg_grad.abs() <= alpha + 1e-5).all()
    ols_residuals = price - features @ np.linalg.lstsq(features, price, rcond=1e-10)[0]
    assert (residuals**2).mean() <= 1.1 * (ols_residuals**2).mean()

    penalties_df = spark.read.parquet(f"{tmp_path}/penalties")
    assert penalties_df.count() >= 100
    assert_same_rows(penalties_df.where("chosen").select("alpha"), [(alpha,)])


def test_lasso_validation_mse_matches_reference_cross_validation(
    spark, small_dir, tmp_path
):
    lasso_feature_selection(spark, small_dir, str(tmp_path))
    penalties = pd.read_parquet(tmp_path / "penalties")
    assert penalties.chosen.idxmax() == penalties.validation_mse.idxmin()
    rows = with_folds(raw_train(spark, small_dir), "listing_id").toArrow().to_pandas()
    rows = rows[np.isfinite(rows[NUMERIC_COLUMNS]).all(axis=1)]
    candidate, fold_mses = penalties.iloc[30], []
    for fold in range(5):
        train = rows[rows.fold_no != fold]
        holdout = rows[rows.fold_no == fold]
        features = train[NUMERIC_FEATURES]
        scaled = (rows[NUMERIC_FEATURES] - features.mean()) / features.std(ddof=0)
        x = scaled.loc[train.index].to_numpy()
        y = train.price.to_numpy() - train.price.mean()
        weights = np.zeros(5)
        for _ in range(2000):
            updated = weights + x.T @ (y - x @ weights) / len(y) / 5
            weights = np.sign(updated) * np.maximum(
                np.abs(updated) - candidate.alpha / 5, 0
            )
        predicted = train.price.mean() + scaled.loc[holdout.index] @ weights
        fold_mses.append(((holdout.price - predicted) ** 2).mean())
    assert candidate.validation_mse == pytest.approx(np.mean(fold_mses))


def test_feature_selection_handles_no_valid_rows(spark, awkward_dir):
    assert recursive_feature_elimination(spark, awkward_dir).isEmpty()
    result_df = lasso_feature_selection(spark, awkward_dir)
    assert_same_rows(
        result_df, [(name, 0.0, False, 1.0, 0) for name in NUMERIC_FEATURES]
    )


def test_lasso_raises_on_non_convergence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lotwash.operators.selection._MAX_SWEEPS", 2)
    monkeypatch.setattr("lotwash.operators.selection._TOLERANCE", -1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        lasso_feature_selection(spark, write_synthetic_listings(tmp_path, noise=1))
