"""Tests for brand and model cleaning and its physical plan."""

import io
import math
import re
from contextlib import redirect_stdout

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwash.functions.rules import MAX_NESTED_RULES, InvalidRule
from lotwash.operators.cleaning import clean, map_column
from lotwash.operators.columns import apply_to_columns, drop_columns, create_local_frame
from lotwash.operators.dictionary import Dictionary
from lotwash.plans import cleaning, dictionaries, distributions, preparation, screening
from lotwash.plans.common import load_clean_train
from lotwash.sources.tables import read_edition
from tests import samples
from tests.compare import assert_same_rows, get_physical_plan

# Each case is (raw brand, raw model, expected brand, expected model).
CASES = {
    "last entry of a key wins": ("ARVO2", "lumina", "Arvo", "Lumina"),
    "unknown brand is erased, then filled": ("zzz", " Comet", "Arvo", "Comet"),
    "null label is filled too": ("unknown", "N2", "Solo", "N2"),
    "stated brand beats the model": ("zeda", "Comet", "Žeda", "Comet"),
    "filled brand is spelt as its dictionary has it": (
        None,
        "Lumina",
        "Zeda",
        "Lumina",
    ),
    "a clean label need not be a key": ("Žeda", None, None, None),
    "rules apply before and after the lookup": (
        None,
        "New C0met Mk2",
        "Arvo",
        "Comet II $",
    ),
    "rules also apply to a spelling that is a key": (None, "Newton", None, None),
    "unknown model fills nothing": (None, "Comets", None, None),
    "empty key can be listed": ("007", "--", "Blank", None),
}


@pytest.fixture(scope="module")
def edition(spark, awkward_dir):
    return read_edition(spark, awkward_dir)


def test_clean_standardizes_brand_and_model(spark, edition):
    rows = [(name, *case[:2]) for name, case in CASES.items()]
    raw_df = create_local_frame(
        spark, rows, "name string, `the.make` string, `the type` string"
    )
    cleaned_df = clean(raw_df, edition, brand="the.make", model="the type")
    assert cleaned_df.columns == raw_df.columns
    assert_same_rows(cleaned_df, [(name, *case[2:]) for name, case in CASES.items()])


def test_dictionary_accepts_python_mapping(spark):
    df = create_local_frame(spark, [("a",), ("A",), (None,)], "code string")
    mapped_df = map_column(
        df, "code", Dictionary(spark, {"a": "first"}), into="meaning"
    )
    assert_same_rows(mapped_df, [("a", "first"), ("A", None), (None, None)])


def test_listings_are_scanned_once_and_never_shuffled(spark, small_dir):
    plan = get_physical_plan(load_clean_train(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert " Exchange" not in plan and "Python" not in plan


def test_cleaning_codegen_stays_well_below_jit_method_size_limit(
    spark, small_dir, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    with redirect_stdout(io.StringIO()) as codegen_output:
        load_clean_train(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())
    # The JVM does not JIT-compile methods over 8,000 bytes. Leave headroom for downstream
    # operators, which are fused into the same codegen stage.
    assert 0 < max(map(int, method_sizes)) < 5000


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    future_year_df = screening.future_year_listings(spark, small_dir)
    assert "GreaterThan(reg_year,2020.0)" in get_physical_plan(future_year_df)
    assert "Or(LessThan(reg_year" in get_physical_plan(
        distributions.iqr_outliers(spark, small_dir)
    )
    counts_df = cleaning.brand_counts_after_cleaning(spark, small_dir)
    assert "ReadSchema: struct<brand:string,model:string>" in get_physical_plan(
        counts_df
    )


def test_unknown_columns_raise(spark, edition, awkward_dir):
    df = create_local_frame(spark, [], "brand string, model string")
    with pytest.raises(ValueError, match="make"):
        clean(df, edition, brand="make")
    with pytest.raises(ValueError, match="price"):
        drop_columns(df, ["price"])
    with pytest.raises(ValueError, match="cost"):
        preparation.split_features_target(spark, awkward_dir, target="cost")


def test_dictionary_without_label_column_raises(spark, tmp_path):
    aliases = pd.DataFrame({"entry_no": [1], "alias_key": ["a"]})
    aliases.to_parquet(tmp_path / "brand_aliases.parquet")
    with pytest.raises(ValueError, match="brand"):
        read_edition(spark, str(tmp_path), "brand_aliases")


@pytest.mark.parametrize("job", [cleaning.clean_listings, cleaning.regex_rewrite])
def test_invalid_rule_fails_job(spark, tmp_path, job):
    data_dir = samples.write_tables(tmp_path, model_rules=[(1, "a", "b"), (2, "[", "")])
    with pytest.raises(InvalidRule, match="Rule 2"):
        job(spark, data_dir)


def test_apply_to_columns_returns_null_for_missing_values(spark):
    df = create_local_frame(
        spark, [("a", 1.0), (None, math.nan)], "text string, number double"
    )
    result_df = apply_to_columns(
        df, df.columns, lambda x: F.concat_ws("", x, F.lit("!"))
    )
    assert_same_rows(result_df, [("a!", "1.0!"), (None, None)])


def test_apply_to_columns_accepts_pandas_udf(spark):
    @F.pandas_udf("string")
    def to_title_case(texts: pd.Series) -> pd.Series:
        return texts.fillna("none").str.title()

    df = create_local_frame(spark, [("semi auto",), (None,)], "text string").coalesce(1)
    assert_same_rows(
        apply_to_columns(df, ["text"], to_title_case), [("Semi Auto",), (None,)]
    )


def test_rule_impact_with_more_rules_than_nesting_limit(spark, tmp_path):
    n_rules = MAX_NESTED_RULES + 2
    data_dir = samples.write_tables(
        tmp_path,
        train_listings=[
            {"listing_id": 1, "model": "k0"},
            {"listing_id": 2, "model": "k40"},
        ],
        model_rules=[(i, f"^k{i}$", f"k{i + 1}") for i in range(n_rules)],
        model_aliases=[(1, f"k{n_rules}", "Last")],
    )
    expected = [(i, 1 + (i >= 40), 0, 1 + (i >= 40)) for i in range(n_rules)]
    assert_same_rows(dictionaries.rule_impact(spark, data_dir), expected)
