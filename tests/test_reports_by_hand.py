"""Test reports on eight synthetic listings against results computed by hand or with pandas."""

import math
from itertools import combinations

import pandas as pd
import pytest

from lotwash.catalog import JOBS
from lotwash.listings import NUMERIC_COLUMNS
from tests import samples
from tests.compare import assert_same_rows

COLUMNS = (
    "listing_id brand model reg_year mileage engine_size transmission price".split()
)
TRAIN = [
    (7, "Arvo", "Comet", 2018, 10, 1.0, "Manual", 100),
    (2, "ARVO", "New Comet", 2018, 30, 1.0, "manual", 200),
    (3, "Arvo", "Com", 2015, 20, 1.0, "Auto", 300),
    (4, "Arvo", "Comic", math.nan, 20, 1.0, "Auto", 400),
    (5, "Bel-Mont", "Comet", 2020, math.inf, 1.0, None, 500),
    (6, "", "Comic", 2019, 5, 1.0, "", math.nan),
    (1, None, "COM", None, 40, 1.0, "Manual", 300),
    (8, "unknown", "Orphan", 2016, 50, 1.0, "Auto", 600),
]
TEST = [
    (20, "Arvo", "Comet", 2018, 100),
    (21, "Zeda", None, 2021, 200),
    (22, "arvo", "Ghost"),
]
SUBMISSION = [
    (20, 1.0),
    (20, math.nan),
    (20, 1.0),
    (21, 0.0),
    (None, 5.0),
    (None, None),
    (9, 2.0),
]
DICTIONARIES = {
    "brand_aliases": [
        ("arvo", "Wrong"),
        ("arvo", "Arvo"),
        ("bel mont", "Bel-Mont"),
        ("zeda", "Žeda"),
        ("Zeda", "Žeda"),
        ("unknown", None),
    ],
    "model_aliases": [
        ("comet", "Comet"),
        ("comet", "Comet"),
        ("comic", "Comic"),
        ("orphan", "Orphan"),
        ("ghost", None),
    ],
    "model_rules": [("^new", "")],
    "model_brands": [("Comet", "Bel Mont"), ("Comic", "Arvo")],
}

EXPECTED = {
    "alias_usage": [
        ("brand_aliases", "arvo", "Arvo", 4, 2),
        ("brand_aliases", "bel mont", "Bel-Mont", 1, 0),
        ("brand_aliases", "zeda", "Žeda", 0, 1),
        ("brand_aliases", "Zeda", "Žeda", 0, 0),
        ("brand_aliases", "unknown", None, 1, 0),
        ("model_aliases", "comet", "Comet", 3, 1),
        ("model_aliases", "comic", "Comic", 2, 0),
        ("model_aliases", "orphan", "Orphan", 1, 0),
        ("model_aliases", "ghost", None, 0, 1),
    ],
    "unmapped_spellings": [("brand", "", 1, 1, ""), ("model", "com", 2, 2, "COM")],
    "brand_model_conflicts": [
        ("Arvo", "Comet", "Bel Mont", 2, False),
        ("Bel-Mont", "Comet", "Bel Mont", 1, True),
    ],
    "dictionary_check": [
        ("brand_aliases", "conflicting_key", "arvo"),
        ("brand_aliases", "unnormalised_key", "Zeda"),
        ("brand_aliases", "lost_on_recleaning", "Žeda"),
        ("model_aliases", "repeated_key", "comet"),
        ("model_aliases", "no_parent", "Orphan"),
        ("model_brands", "foreign_label", "Bel Mont"),
    ],
    "dictionary_size": [(4, 3, 4)],
    "cleaning_audit": [
        ("raw", 8, 1, 0, 0, 6, 6),
        ("brands_mapped", 8, 3, 0, 0, 3, 6),
        ("models_mapped", 8, 3, 2, 1, 3, 4),
        ("brands_filled", 8, 2, 2, 1, 3, 4),
    ],
    "complete_truncated_models": [("Arvo", "com", "Comet", 2, 2, 1)],
    "missing_patterns": [
        ("previous_owners,paint_score,fuel_type,seller_note", 4, 2),
        ("brand,previous_owners,paint_score,fuel_type,seller_note", 5, 1),
        ("model,previous_owners,paint_score,fuel_type,seller_note", 5, 1),
        ("reg_year,previous_owners,paint_score,fuel_type,seller_note", 5, 1),
        ("previous_owners,paint_score,transmission,fuel_type,seller_note", 5, 1),
        ("previous_owners,paint_score,fuel_type,seller_note,price", 5, 1),
        (
            "brand,model,reg_year,previous_owners,paint_score,fuel_type,seller_note",
            7,
            1,
        ),
    ],
    "distinct_values": [
        (name, seen_no, value, first_id)
        for name, first_ids in {
            "raw_brand": {
                None: 1,
                "ARVO": 2,
                "Arvo": 3,
                "Bel-Mont": 5,
                "": 6,
                "unknown": 8,
            },
            "mapped_brand": {None: 1, "Arvo": 2, "Bel-Mont": 5},
            "clean_model": {None: 1, "Comet": 2, "Comic": 4, "Orphan": 8},
        }.items()
        for seen_no, (value, first_id) in enumerate(first_ids.items(), start=1)
    ],
    "value_counts": [
        (name, spelling, n, n / sum(counts.values()))
        for name, counts in {
            "brand": {"Arvo": 3, "ARVO": 1, "Bel-Mont": 1, "": 1, "unknown": 1},
            "model": {
                "Comet": 2,
                "New Comet": 1,
                "Com": 1,
                "COM": 1,
                "Comic": 2,
                "Orphan": 1,
            },
            "transmission": {"Manual": 2, "manual": 1, "Auto": 3, "": 1},
        }.items()
        for spelling, n in counts.items()
    ],
    # The median price is 300, so listings 4, 5 and 8 are in the above-median class.
    "chi_square_feature_filter": [
        ("brand", 5, 2, 15 / 8, math.sqrt(3 / 8)),
        ("model", 5, 3, 20 / 9, 2 / 3),
        ("transmission", 6, 2, 3.0, math.sqrt(1 / 2)),
        ("fuel_type", 0, 0, None, None),
    ],
    "train_test_category_shift": [
        (name, value, n_train, n_test, n_train / 8, n_test / 3)
        for name, counts in {
            "brand": {"Arvo": (5, 2), "Bel-Mont": (1, 0), "Žeda": (0, 1), None: (2, 0)},
            "model": {"Comet": (3, 1), "Comic": (2, 0), "Orphan": (1, 0), None: (2, 2)},
        }.items()
        for value, (n_train, n_test) in counts.items()
    ],
    "train_test_numeric_shift": [
        ("reg_year", 6, 2, 12106 / 6, 2019.5, 0.5),
        ("mileage", 7, 2, 25.0, 150.0, 1.0),
        ("engine_size", 8, 0, 1.0, None, None),
        ("previous_owners", 0, 0, None, None, None),
        ("paint_score", 0, 0, None, None, None),
    ],
    "submission_check": [
        (22, "absent", 0),
        (9, "unknown", 1),
        (20, "repeated", 3),
        (20, "bad_price", 3),
        (21, "bad_price", 1),
        *((None, problem, 2) for problem in ("unknown", "repeated", "bad_price")),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("by-hand"),
        train_listings=[dict(zip(COLUMNS, row)) for row in TRAIN],
        test_listings=[dict(zip(COLUMNS, row)) for row in TEST],
        sample_submission=SUBMISSION,
        **{
            name: samples.number_entries(entries)
            for name, entries in DICTIONARIES.items()
        },
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), EXPECTED[name])


def test_head_rows_orders_by_id_then_price(spark, data_dir):
    head_df = JOBS["head_rows"](spark, data_dir).select(
        "table_name", "listing_id", "price"
    )
    expected = {
        "train_listings": [(1, 300.0), (2, 200.0), (3, 300.0), (4, 400.0), (5, 500.0)],
        "test_listings": [(20, None), (21, None), (22, None)],
        "sample_submission": [(9, 2.0), (20, 1.0), (20, 1.0), (20, None), (21, 0.0)],
    }
    assert_same_rows(
        head_df, [(name, *row) for name, rows in expected.items() for row in rows]
    )


def test_spearman_matches_pandas(spark, data_dir):
    pdf = pd.DataFrame(TRAIN, columns=COLUMNS).reindex(columns=NUMERIC_COLUMNS)
    pdf = pdf.replace(math.inf, math.nan)
    rho = pdf.corr("spearman")
    expected = [
        (
            a,
            b,
            len(pdf[[a, b]].dropna()),
            None if math.isnan(rho[a][b]) else float(rho[a][b]),
        )
        for a, b in combinations(sorted(NUMERIC_COLUMNS), 2)
    ]
    assert_same_rows(JOBS["spearman_feature_filter"](spark, data_dir), expected)
