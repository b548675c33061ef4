"""Price models trained on cleaned listings.

All models are linear in the same features. Prices fall by a percentage per year and per mile rather
than by a fixed amount, so the regression target is the log price. Categorical columns are target
encoded: a category's *effect* is the difference between its listings' log price and the overall
mean. A missing or implausible number sets an indicator feature, whose learned weight acts as the
imputed value.

Cross-validation runs one *trial* per fold, trained on the other folds. The target encodings for all
trials are computed in one aggregation and stored as arrays, and all trials are scored in one pass.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.listings import (
    CATEGORICAL_COLUMNS,
    COLLECTION_YEAR,
    HAS_USABLE_PRICE,
    KEY,
    NAME_COLUMNS,
)
from lotwash.operators.baseline import with_out_of_fold_baseline_price
from lotwash.operators.columns import create_local_frame
from lotwash.operators.folds import N_FOLDS, with_folds
from lotwash.operators.imputation import overall_median
from lotwash.operators.linear import (
    LOGISTIC,
    SQUARED,
    SQUARED_HINGE,
    ModelSpec,
    fit_linear,
)
from lotwash.operators.lookup import lookup
from lotwash.workspace import (
    Measured,
    ScratchSpace,
    checkpoint,
    measure,
    run_concurrently,
)

REFERENCE_YEAR = COLLECTION_YEAR - 3

# Numeric features, centered near 0 for a typical car. Implausible values become null.
NUMERIC_FEATURE_EXPRS = {
    "age": f"if(reg_year BETWEEN 1980 AND {COLLECTION_YEAR}, {REFERENCE_YEAR} - reg_year, NULL)",
    "miles": "if(abs(mileage) < 500000, abs(mileage) / 25000 - 1, NULL)",
    "owners": "if(abs(previous_owners) <= 20, abs(previous_owners) - 2, NULL)",
    "litres": "if(engine_size > 0 AND engine_size <= 10, engine_size - 1.6D, NULL)",
    "paint": "if(paint_score BETWEEN 0 AND 100, paint_score / 20 - 3, NULL)",
}

# SQL template for each feature, with a placeholder for the trial index.
FEATURES = {
    **{name: f"coalesce({name}, 0D)" for name in NUMERIC_FEATURE_EXPRS},
    **{f"no_{name}": f"double({name} IS NULL)" for name in NUMERIC_FEATURE_EXPRS},
    "log_age": "coalesce(ln(1 + age / 4), 0D)",
    "root_miles": "coalesce(sqrt(miles + 1) - 1, 0D)",
    **{
        f"{name}_effect": f"coalesce({name}_effects[{{trial}}], 0D)"
        for name in CATEGORICAL_COLUMNS
    },
}

# Shrinks each target encoding towards 0, as if its category had this many extra mean-price listings.
SMOOTHING_WEIGHT = 10

CLASSIFIERS = {"logistic": LOGISTIC, "support_vector": SQUARED_HINGE}


@dataclass(frozen=True)
class PriceModel:
    """A fitted model: target encodings (``effects``) and ``weights``, with the intercept first."""

    effects: Measured
    weights: list[float]

    @classmethod
    def fit(cls, listings: DataFrame) -> "PriceModel":
        """Train on cleaned ``listings`` with a usable price. With none, the model predicts 1."""
        with _staged_trials(listings, held_out_folds=[None]) as trials:
            (weights,) = fit_linear(trials.rows, trials.fits(SQUARED, "ln(price)"))
        return cls(trials.effects, weights)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Return ``listing_id`` and a finite, positive ``price`` for every cleaned listing."""
        encoded_df = _with_target_encodings(
            _select_model_inputs(listings, KEY), self.effects
        )
        return encoded_df.selectExpr(
            KEY, f"{_predicted_price_sql([self.weights], trial='0')} AS price"
        )

    def save(self, path: str) -> None:
        """Write the model as the Parquet tables ``effects`` and ``weights`` under ``path``."""
        spark = self.effects.frame.sparkSession
        named_weights = list(zip(["intercept", *FEATURES], self.weights))
        weights_df = create_local_frame(
            spark, named_weights, "feature string, weight double"
        ).coalesce(1)
        tables = {"effects": self.effects.frame, "weights": weights_df}
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{path}/{name}", "overwrite")
                for name, df in tables.items()
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a saved model from ``path``."""
        weights = dict(spark.read.parquet(f"{path}/weights").collect())
        effects = measure(spark.read.parquet(f"{path}/effects"))
        return cls(effects, [weights[name] for name in ["intercept", *FEATURES]])


def cross_validate_prices(listings: DataFrame) -> DataFrame:
    """Return each usable price with its out-of-fold ``predicted_price`` and ``baseline_price``."""
    with _staged_trials(listings, range(N_FOLDS)) as trials:
        weights, baseline_df = run_concurrently(
            listings.sparkSession,
            [
                lambda: fit_linear(trials.rows, trials.fits(SQUARED, "ln(price)")),
                lambda: with_out_of_fold_baseline_price(trials.inputs),
            ],
        )
        prediction_sql = (
            f"{_predicted_price_sql(weights, trial='fold_no')} AS predicted_price"
        )
        encoded_df = _with_target_encodings(baseline_df, trials.effects)
        return checkpoint(
            encoded_df.selectExpr(
                KEY, "fold_no", "price", prediction_sql, "baseline_price"
            )
        )


def cross_validate_bands(listings: DataFrame) -> DataFrame:
    """Label each usable price as above the median or not, with out-of-fold classifier predictions."""
    with _staged_trials(listings, range(N_FOLDS)) as trials:
        is_above_median = f"price > {overall_median(trials.inputs, 'price') or 0}D"
        specs = [
            spec
            for loss in CLASSIFIERS.values()
            for spec in trials.fits(loss, is_above_median)
        ]
        weights = fit_linear(trials.rows, specs)
        predictions_sql = ", ".join(
            f"'{name}', {_score_sql(weights[i * N_FOLDS : (i + 1) * N_FOLDS], trial='fold_no')} > 0"
            for i, name in enumerate(CLASSIFIERS)
        )
        return checkpoint(
            trials.rows.selectExpr(
                "*",
                f"stack({len(CLASSIFIERS)}, {predictions_sql}) AS (classifier, predicted_dear)",
            ).selectExpr(
                "classifier",
                KEY,
                "fold_no",
                f"{is_above_median} AS is_dear",
                "predicted_dear",
            )
        )


@contextmanager
def _staged_trials(
    listings: DataFrame, held_out_folds: Sequence[int | None]
) -> Iterator["_Trials"]:
    priced_df = listings.where(HAS_USABLE_PRICE)
    with ScratchSpace(listings.sparkSession) as scratch:
        yield _Trials(
            scratch.stage(
                with_folds(_select_model_inputs(priced_df, KEY, "price"), KEY)
            ),
            held_out_folds,
        )


class _Trials:
    """Listings with a usable price, target encoded once for all trials (one per held-out fold)."""

    def __init__(self, inputs_df: DataFrame, held_out_folds: Sequence[int | None]):
        self._is_training = [
            "true" if k is None else f"fold_no != {k}" for k in held_out_folds
        ]
        self.inputs = inputs_df
        means_df = self.inputs.selectExpr(
            *(
                f"coalesce(avg(ln(price)) FILTER (WHERE {condition}), 0D)"
                for condition in self._is_training
            )
        )
        self.effects = self._effects(means_df.first())
        self.rows = _with_target_encodings(self.inputs, self.effects)

    def fits(self, loss: str, label: str) -> list[ModelSpec]:
        """Return one model spec per trial, using that trial's training rows and encodings."""
        return [
            ModelSpec(
                loss,
                label,
                [sql.format(trial=trial) for sql in FEATURES.values()],
                is_training,
            )
            for trial, is_training in enumerate(self._is_training)
        ]

    def _effects(self, means: Sequence[float]) -> Measured:
        encodings_sql = ", ".join(
            f"sum(if({is_training}, log_price - {mean}D, 0D))"
            f" / (count_if({is_training}) + {SMOOTHING_WEIGHT})"
            for is_training, mean in zip(self._is_training, means)
        )
        return measure(
            self.inputs.selectExpr("*", "ln(price) AS log_price")
            .unpivot(
                ["fold_no", "log_price"], CATEGORICAL_COLUMNS, "column_name", "level"
            )
            .groupBy("column_name", "level")
            .agg(F.expr(f"array({encodings_sql}) AS effects"))
        )


def _select_model_inputs(listings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the model's input columns. This step uses no fitted state."""
    categorical_exprs = (
        name if name in NAME_COLUMNS else f"lower(trim({name})) AS {name}"
        for name in CATEGORICAL_COLUMNS
    )
    numeric_exprs = (f"{sql} AS {name}" for name, sql in NUMERIC_FEATURE_EXPRS.items())
    return listings.selectExpr(*passthrough_cols, *categorical_exprs, *numeric_exprs)


def _with_target_encodings(df: DataFrame, encodings: Measured) -> DataFrame:
    for name in CATEGORICAL_COLUMNS:
        encoding_df = encodings.frame.where(f"column_name = '{name}'").selectExpr(
            f"level AS {name}", f"effects AS {name}_effects"
        )
        table = (
            encodings.viewed(encoding_df)
            if encodings.fits_broadcast
            else measure(encoding_df)
        )
        df = lookup(df, table, [name], null_matches=True)
    return df


def _score_sql(weights_by_trial: Sequence[Sequence[float]], trial: str) -> str:
    """Build SQL for a row's linear score. ``trial`` is a SQL expression for the trial index."""
    features = ["1", *(sql.format(trial=trial) for sql in FEATURES.values())]
    return " + ".join(
        f"array({', '.join(f'{weight}D' for weight in weights)})[{trial}] * {feature}"
        for feature, weights in zip(features, zip(*weights_by_trial))
    )


def _predicted_price_sql(
    weights_by_trial: Sequence[Sequence[float]], trial: str
) -> str:
    return f"exp(greatest(-700, least(700, {_score_sql(weights_by_trial, trial)})))"
