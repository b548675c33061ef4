"""Median-price baseline predictions and submission validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers
from lotwash.listings import HAS_USABLE_PRICE
from lotwash.operators.folds import N_FOLDS
from lotwash.operators.lookup import lookup
from lotwash.operators.quantiles import quantiles
from lotwash.operators.rows import explode_matching_conditions
from lotwash.operators.tally import Tally
from lotwash.workspace import Measured, measure

# Grouping columns for each price basis, most specific first.
GROUPING_LEVELS = {"model": ["brand", "model"], "brand": ["brand"], "all": []}

_GROUP_KEYS = ["basis", "brand", "model"]


def with_baseline_price(train_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Add ``baseline_price``, the median usable training price of the group, and its ``basis``.

    Groups by brand and model, falling back to brand and then to the global median. Null join keys
    never match.
    """
    counts = _price_counts(train_df, "count(*) AS weight")
    return _join_median_prices(
        listings_df, Tally(counts.frame, _GROUP_KEYS, counts.n_rows), by=[]
    )


def with_out_of_fold_baseline_price(listings_df: DataFrame) -> DataFrame:
    """Like ``with_baseline_price``, but train on the listings outside each row's ``fold_no``."""
    out_of_fold_counts_sql = ", ".join(
        f"count_if(fold_no != {fold})" for fold in range(N_FOLDS)
    )
    counts = _price_counts(listings_df, f"array({out_of_fold_counts_sql}) AS weights")
    weights_df = counts.frame.selectExpr(
        *_GROUP_KEYS, "value", "posexplode(weights) AS (fold_no, weight)"
    )
    prices = Tally(
        weights_df.where("weight > 0"),
        ["fold_no", *_GROUP_KEYS],
        N_FOLDS * counts.n_rows,
    )
    return _join_median_prices(listings_df, prices, by=["fold_no"])


def _price_counts(train_df: DataFrame, count_sql: str) -> Measured:
    """Aggregate ``count_sql`` by group and usable price for all grouping levels in one scan."""
    stack_args = "3, 'model', brand, model, 'brand', brand, '', 'all', '', ''"
    return measure(
        train_df.where(HAS_USABLE_PRICE)
        .selectExpr(
            f"stack({stack_args}) AS (basis, brand, model)", "* EXCEPT (brand, model)"
        )
        .where("brand IS NOT NULL AND model IS NOT NULL")
        .groupBy(*_GROUP_KEYS, F.expr("price AS value"))
        .agg(F.expr(count_sql))
    )


def _join_median_prices(
    listings_df: DataFrame, prices: Tally, by: list[str]
) -> DataFrame:
    global_median_sql = "max(if(basis = 'all', median, NULL))"
    medians = measure(quantiles(prices, {"median": 0.5}), overall=global_median_sql)
    priced_df = listings_df
    for basis, group_columns in GROUPING_LEVELS.items():
        join_keys = [*by, *group_columns]
        if join_keys:
            level_df = medians.frame.where(f"basis = '{basis}'")
            lookup_df = level_df.selectExpr(*join_keys, f"median AS by_{basis}")
            priced_df = lookup(priced_df, medians.viewed(lookup_df), join_keys)
        else:
            priced_df = priced_df.withColumn(
                "by_all", F.lit(medians.metrics["overall"]).cast("double")
            )
    return priced_df.selectExpr(
        *quote_identifiers(listings_df.columns),
        "coalesce(by_model, by_brand, by_all) AS baseline_price",
        "if(by_model IS NOT NULL, 'model', if(by_brand IS NOT NULL, 'brand', 'all')) AS basis",
    )


def validate_submission(submission_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return violations of the rule that a submission has exactly one usable price per listing.

    Both tables are counted by id in one aggregation, so hot keys and null ids cause no skew.
    """
    submitted_df = submission_df.selectExpr(
        "listing_id", "true AS submitted", f"{HAS_USABLE_PRICE} AS usable"
    )
    per_id_df = (
        submitted_df.union(listings_df.selectExpr("listing_id", "false", "true"))
        .groupBy("listing_id")
        .agg(
            F.expr("count_if(submitted) AS n_rows"),
            F.expr("any(NOT submitted) AS expected"),
            F.expr("every(usable IS TRUE) AS usable"),
        )
    )
    problems = {
        "absent": "n_rows = 0",
        "unknown": "NOT expected",
        "repeated": "n_rows > 1",
        "bad_price": "NOT usable",
    }
    return explode_matching_conditions(per_id_df, problems, "problem").select(
        "listing_id", "problem", "n_rows"
    )
