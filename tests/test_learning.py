"""Test learned dictionaries on held-out listings and against the curated dictionaries."""

import string

import pytest

from lotwash.operators.cleaning import canonicalize_model
from lotwash.operators.columns import create_local_frame
from lotwash.operators.dictionary import Edition
from lotwash.operators.learning import learn_dictionary
from lotwash.plans.cleaning import canonicalize_categories
from lotwash.plans.dictionaries import learn_alias_dictionary, learn_brand_aliases
from lotwash.sources.mapping_documents import read_json_dictionaries
from lotwash.sources.tables import TEST, read_edition, read_table
from tests import samples
from tests.compare import assert_same_rows


def learn_dictionaries(spark, data_dir: str, output_dir: str) -> Edition:
    learn_alias_dictionary(spark, data_dir, output_dir)
    return read_json_dictionaries(spark, output_dir, {"models": "models.json"})


def test_learned_dictionary_generalizes_to_held_out_listings(
    spark, medium_dir, tmp_path
):
    learned = learn_dictionaries(spark, medium_dir, str(tmp_path))
    curated = read_edition(spark, medium_dir)
    test_df = read_table(spark, medium_dir, TEST)
    test_df = canonicalize_model(test_df, learned.models, learned.rules, into="learned")
    test_df = canonicalize_model(test_df, curated.models, curated.rules, into="kept")
    labels = test_df.select("learned", "kept").toArrow().to_pandas()
    assert labels.learned.count() > labels.kept.count()
    # Label text may differ, but both dictionaries must group the listings the same way.
    pair_counts = labels.dropna().value_counts()
    for column in ("learned", "kept"):
        assert pair_counts.groupby(column).max().sum() >= 0.99 * labels.kept.count()


def test_learning_distinguishes_typos_from_similar_model_names(spark, tmp_path):
    # The model names and their typos are synthetic.
    names = ["Comet", "Lumino", "Orbital", "Tornado", "Solaris", "Newton"]
    spellings = {name: 300 for name in names} | {
        "Comet+": 20,
        "Comet Estate": 9,
        "2 Tier": 500,
    }
    spellings |= {"3 Tier": 6, "COMET": 30, "Come": 12, "Cimet": 4, "Cmoet": 3}
    for name in names:
        spellings |= {f"New {name}": 1, f"{name} 1.6 TD": 1, name.replace("o", "0"): 2}
    rows = [("Arvo", model) for model, n in spellings.items() for _ in range(n)]
    rows += [(brand, "tbc") for brand in ("Arvo", "Zeda", "Solo")] * 4
    listings = [
        {"listing_id": i, "brand": b, "model": m} for i, (b, m) in enumerate(rows)
    ]
    data_dir = samples.write_tables(tmp_path / "in", train_listings=listings)
    learned = learn_dictionaries(spark, data_dir, str(tmp_path / "out"))
    expected = {name: name for name in ("Comet+", "Comet Estate", "3 Tier", "Newton")}
    expected |= dict.fromkeys(
        ["COMET", "Come", "Cimet", "New Comet", "Comet 2.0 GT 5dr"], "Comet"
    )
    expected |= {"C0met+": "Comet+", "Cmoet": "Comet", "tbc": None}
    raw_df = create_local_frame(
        spark, [(spelling,) for spelling in expected], "model string"
    )
    cleaned_df = canonicalize_model(raw_df, learned.models, learned.rules, into="clean")
    assert dict(cleaned_df.collect()) == expected


def test_learned_brand_groups_match_curated_dictionary(spark, medium_dir):
    curated = dict(read_edition(spark, medium_dir).brands.table.frame.collect())
    learned = {
        row.alias_key: row.brand
        for row in learn_brand_aliases(spark, medium_dir).collect()
    }
    pairs = {(curated[key], label) for key, label in learned.items() if key in curated}
    assert sorted(label for label, _ in pairs) == sorted(set(curated.values()) - {None})
    assert len({label for _, label in pairs}) == len(pairs)


def test_categories_are_canonicalized_without_dictionary(spark, tmp_path):
    values = (
        ["Manual"] * 300
        + ["Semi-Auto"] * 60
        + [" MANUAL ", "anual", "Manua", "semi-aut"] * 3
    )
    listings = [
        {"listing_id": i, "transmission": text} for i, text in enumerate([*values, "?"])
    ]
    data_dir = samples.write_tables(tmp_path, train_listings=listings)
    counts = (
        canonicalize_categories(spark, data_dir)
        .groupBy("transmission", "fuel_type")
        .count()
    )
    assert_same_rows(
        counts, [("Manual", None, 309), ("Semi-Auto", None, 63), (None, None, 1)]
    )


def make_spellings_df(spark, counts: dict[str, int]):
    counts_df = create_local_frame(spark, list(counts.items()), "text string, n int")
    return counts_df.selectExpr("explode(array_repeat(text, n)) AS text")


@pytest.mark.parametrize("n_common", [2_000, 200_000])
def test_rare_and_long_labels_are_retained_regardless_of_table_size(spark, n_common):
    phrase = "plug in hybrid with range extender"
    long_word = "abcdefghij" * 10
    counts = {"Petrol": n_common, "Hydrogen": 8, phrase: 500, long_word: 40, "zz": 2}
    counts |= {phrase[:-2]: 3, f"{phrase} now": 1, f"a {phrase}": 1, long_word[:90]: 3}
    learned = learn_dictionary(make_spellings_df(spark, counts), "text")
    assert_same_rows(
        learned.aliases.groupBy("label").sum("n_rows"),
        [("Petrol", n_common), ("Hydrogen", 8), (phrase, 505), (long_word, 43)],
    )
    assert_same_rows(learned.unresolved, [("zz", "zz", 2)])


def test_learns_all_valid_prefix_rules(spark):
    # Synthetic model names and synthetic prefixes that sellers add to them.
    names = ["Comet", "Lumino", "Orbital", "Tornado", "Solaris"]
    prefixes = [f"zz{letter}q" for letter in string.ascii_lowercase[:25]]
    counts = {f"{prefix} {name}": 1 for prefix in [*prefixes, "sol"] for name in names}
    learned = learn_dictionary(
        make_spellings_df(spark, counts | dict.fromkeys(names, 300)), "text"
    )
    assert sorted(rule.regex for rule in learned.rules) == [
        f"^{prefix}" for prefix in prefixes
    ]


def test_non_latin_and_unresolved_categories_are_retained(spark, tmp_path):
    values = ["Дизель"] * 500 + [
        " ДИЗЕЛЬ",
        "Дизел",
        "電気",
        "電気",
        "電気",
        " wood  gas ",
    ]
    listings = [{"listing_id": i, "fuel_type": text} for i, text in enumerate(values)]
    data_dir = samples.write_tables(tmp_path / "in", train_listings=listings)
    cleaned_df = canonicalize_categories(spark, data_dir, str(tmp_path), ["fuel_type"])
    expected = [("Дизель", 502), ("電気", 3), ("wood gas", 1)]
    assert_same_rows(cleaned_df.groupBy("fuel_type").count(), expected)
    unresolved_df = spark.read.parquet(f"{tmp_path}/fuel_type_unresolved")
    assert_same_rows(unresolved_df, [("woodgas", "wood gas", 1)])


def test_empty_input_returns_empty_dictionary(spark, empty_dir):
    assert learn_alias_dictionary(spark, empty_dir).isEmpty()
