"""Listing schema and validation rules."""

from lotwash.functions.numbers import is_above, is_finite, is_fractional

KEY = "listing_id"
TARGET = "price"

# Schema of the training listings. Test listings have no price column.
COLUMN_TYPES = {
    "listing_id": "bigint",
    "brand": "string",
    "model": "string",
    "reg_year": "double",
    "mileage": "double",
    "previous_owners": "double",
    "engine_size": "double",
    "paint_score": "double",
    "transmission": "string",
    "fuel_type": "string",
    "seller_note": "string",
    "price": "double",
}

NAME_COLUMNS = ["brand", "model"]
CATEGORICAL_COLUMNS = [*NAME_COLUMNS, "transmission", "fuel_type"]
NUMERIC_FEATURES = [
    "reg_year",
    "mileage",
    "previous_owners",
    "engine_size",
    "paint_score",
]
NUMERIC_COLUMNS = [*NUMERIC_FEATURES, TARGET]

# Listing columns included in each feed event.
NUMERIC_STATE_COLUMNS = ["reg_year", "mileage", "previous_owners", TARGET]
STATE_COLUMNS = [*NAME_COLUMNS, *NUMERIC_STATE_COLUMNS]

# The listings were collected in this year, so no car can have been registered later.
COLLECTION_YEAR = 2020

IS_FUTURE_YEAR = is_above("reg_year", COLLECTION_YEAR)
IS_NEARLY_NEW = "(mileage < 1000 AND previous_owners = 0)"
HAS_USABLE_PRICE = f"(price > 0 AND {is_finite('price')})"

# Data quality checks for invalid values: check name -> (column, failure condition).
CHECKS = {
    "future_year": ("reg_year", IS_FUTURE_YEAR),
    "fractional_year": ("reg_year", is_fractional("reg_year")),
    "negative_mileage": ("mileage", "mileage < 0"),
    "bad_owners": (
        "previous_owners",
        f"previous_owners < 0 OR {is_fractional('previous_owners')}",
    ),
    "bad_price": ("price", "price <= 0"),
}

# Valid range for the finite values of each numeric feature, and the features that must be integers.
VALID_RANGES = {
    "reg_year": f"reg_year <= {COLLECTION_YEAR}",
    "mileage": "mileage >= 0",
    "previous_owners": "previous_owners >= 0",
    "engine_size": "engine_size > 0",
    "paint_score": "paint_score BETWEEN 0 AND 100",
}
INTEGER_FEATURES = ["reg_year", "previous_owners"]
