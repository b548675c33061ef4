"""Test numeric repair, recovery of models nulled by cleaning, and inference of missing models."""

import math

import duckdb

from lotwash.functions.text import normalize_key
from lotwash.operators.cleaning import clean
from lotwash.plans.common import raw_train
from lotwash.plans.dictionaries import recover_erased_models
from lotwash.plans.preparation import infer_missing_models, repair_numbers
from lotwash.sources.mapping_documents import read_json_dictionaries
from tests import samples
from tests.compare import assert_same_rows


def write_data_folder(directory, columns: str, train: list, test: list = ()) -> str:
    def to_listings(rows):
        return [
            {"listing_id": i, **dict(zip(columns.split(), row))}
            for i, row in enumerate(rows)
        ]

    tables = {"train_listings": to_listings(train), "test_listings": to_listings(test)}
    return samples.write_tables(directory, **tables, **samples.dictionaries())


def test_imputation_falls_back_from_model_to_brand_to_global_median(spark, tmp_path):
    train = [
        ("Arvo", "Comet", 2015, 10),
        ("Arvo", "Comet", 2018, 15),
        ("Arvo", "Comet", 2021, -1),
    ]
    train += [
        ("Arvo", None, 2019, 100),
        (None, None, 2001, 1000),
        ("Zeda", "Lumina", 2018.5, None),
    ]
    test = [("Arvo", "Newton", None, math.inf), (None, None, math.nan, 7)]
    data_dir = write_data_folder(tmp_path, "brand model reg_year mileage", train, test)
    repaired_df = repair_numbers(spark, data_dir).where("repaired_columns != ''")
    assert_same_rows(
        repaired_df.select(
            "dataset", "listing_id", "reg_year", "mileage", "repaired_columns"
        ),
        [
            ("train", 2, 2016.0, 12.5, "reg_year,mileage"),
            ("train", 5, 2016.0, 57.5, "reg_year,mileage"),
            ("test", 0, 2018.0, 15.0, "reg_year,mileage"),
            ("test", 1, 2016.0, 7.0, "reg_year"),
        ],
    )


def test_only_missing_models_are_imputed(spark, tmp_path):
    train = [("Arvo", "Comet", 1.0)] * 30 + [("Arvo", "Comet+", 2.0)] * 20
    test = [
        ("Arvo", None, 2.0),
        ("Arvo", "--", 9.9),
        ("Arvo", "Unheard", 2.0),
        (None, "N2", None),
    ]
    data_dir = write_data_folder(tmp_path, "brand model engine_size", train, test)
    inferred_df = infer_missing_models(spark, data_dir, data_dir).where(
        "dataset = 'test'"
    )
    assert_same_rows(
        inferred_df.select("listing_id", "predicted_model", "model", "model_inferred"),
        [
            (0, "Comet+", "Comet+", True),
            (1, "Comet", "Comet", True),
            (2, "Comet+", None, False),
            (3, "Comet", "N2", False),
        ],
    )
    assert_same_rows(spark.read.parquet(f"{data_dir}/accuracy"), [(1, 0.0)])


def test_model_inference_outperforms_per_brand_mode_baseline(spark, medium_dir):
    labeled_df = (
        infer_missing_models(spark, medium_dir).dropna(subset="known_model").fillna("")
    )
    rows = labeled_df.toArrow().to_pandas()
    train = rows[rows.dataset == "train"]
    test = rows[rows.dataset == "test"]
    mode_by_brand = train.groupby("stated_brand").known_model.agg(
        lambda models: models.mode()[0]
    )
    baseline_accuracy = (
        test.stated_brand.map(mode_by_brand) == test.known_model
    ).mean()
    assert (test.predicted_model == test.known_model).mean() > 1.45 * baseline_accuracy


def test_recovers_nulled_models_without_changing_existing_labels(
    spark, medium_dir, tmp_path
):
    raw_df = raw_train(spark, medium_dir)
    result_df = recover_erased_models(spark, medium_dir, str(tmp_path))
    keyed_df = result_df.join(
        raw_df.select("listing_id", normalize_key("model").alias("key")), "listing_id"
    )
    metrics = duckdb.from_arrow(keyed_df.toArrow()).query(
        "listings",
        """SELECT count_if(old_model != coalesce(model, '') OR old_brand != coalesce(brand, '')),
                  count(DISTINCT model) / count(DISTINCT old_model),
                  avg((model IS NOT NULL)::INT) FILTER (old_model IS NULL AND key IS NOT NULL),
                  avg((levenshtein(key, top) <= 2 OR contains(key, top) OR contains(top, key))::INT)
                      FILTER (old_model IS NULL AND model IS NOT NULL)
           FROM (SELECT *, mode(key) OVER (PARTITION BY model) AS top FROM listings)""",
    )
    n_changed, cardinality_ratio, recovery_rate, plausible_rate = metrics.fetchall()[0]
    assert (
        n_changed == 0
        and cardinality_ratio < 1.5
        and recovery_rate >= 0.85
        and plausible_rate >= 0.95
    )
    mapping_files = {"models": "models.json", "parents": "parents.json"}
    recleaned_df = clean(
        raw_df.where("brand IS NULL"),
        read_json_dictionaries(spark, str(tmp_path), mapping_files),
    )
    columns = ["listing_id", "brand", "model"]
    assert recleaned_df.select(columns).exceptAll(result_df.select(columns)).isEmpty()


def test_new_model_is_assigned_its_most_frequent_brand(spark, tmp_path):
    train = (
        [(" Nova ", "Starling")] * 30
        + [("rvo", "Swift")] * 30
        + [(" ", "Starling")] * 40
    )
    data_dir = write_data_folder(
        tmp_path, "brand model", [(None, "Swif"), (None, "Starling"), *train]
    )
    assert_same_rows(
        recover_erased_models(spark, data_dir).where("listing_id < 2"),
        [(0, None, None, "Arvo", "Swift"), (1, None, None, "Nova", "Starling")],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert infer_missing_models(spark, empty_dir).isEmpty()
    assert recover_erased_models(spark, empty_dir).isEmpty()
