"""Test text normalization and rewrite rules against Python's string and regex functions."""

import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwash.functions.names import literal
from lotwash.functions.rules import (
    MAX_NESTED_RULES,
    InvalidRule,
    Rule,
    apply_rewrite_rules,
)
from lotwash.functions.text import normalize_key, normalize_words
from lotwash.operators.cleaning import canonicalize_model
from lotwash.operators.columns import create_local_frame
from lotwash.operators.dictionary import MODEL_RULES, Dictionary, Edition

WHITE_SPACE = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
TEXTS_STRATEGY = st.text(
    st.sampled_from([*map(chr, range(1, 128)), *WHITE_SPACE, *"ŽéİßｘД🚗"]), max_size=12
)


def evaluate(spark, column_fn, texts: list) -> list:
    df = create_local_frame(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_normalize_words(spark):
    texts = [" Quellix_7", "Q.V.K", "000", "Žem-Brak!", "ΟΔΟΣ", None]
    expected = ["quellix", "q v k", "", "žem brak!", "οδος", None]
    assert evaluate(spark, normalize_words, texts) == expected


def test_normalize_words_splits_on_all_unicode_whitespace(spark):
    texts = [f"{space}a{space}{space}b{space}" for space in WHITE_SPACE]
    assert set(evaluate(spark, normalize_words, texts)) == {"a b"}


def test_normalize_words_accepts_custom_separators(spark):
    assert evaluate(spark, lambda text: normalize_words(text, "._"), ["A-3.x"]) == [
        "a-3 x"
    ]


def test_normalize_key(spark):
    texts = [" Hoskendo-Z", " ELQULO+", "--", "İéｘ", None]
    assert evaluate(spark, normalize_key, texts) == [
        "hoskendoz",
        "elqulo+",
        None,
        "i",
        None,
    ]


def test_normalize_key_accepts_numeric_columns(spark):
    assert spark.range(208, 209).select(normalize_key("id")).first()[0] == "208"


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS_STRATEGY, min_size=30, max_size=60))
def test_normalization_matches_python_and_is_idempotent(spark, texts):
    separated = [
        "".join(" " if "," <= c <= "_" else c for c in text.lower()) for text in texts
    ]
    words = [" ".join(text.split()) for text in separated]
    keys = ["".join(re.findall("[a-z0-9+]", text.lower())) or None for text in texts]
    assert evaluate(spark, normalize_words, texts + words) == words + words
    assert evaluate(spark, normalize_key, texts + keys) == keys + keys


@pytest.mark.filterwarnings("ignore:Possible")
@pytest.mark.parametrize(
    "regex, replacement",
    [
        (r"^(\d)tier?$", r"\1tier"),
        ("a(b)?", r"<\1>"),
        ("(a)", r"\g<1>0"),
        ("(?P<the_word>a)(?P=the_word)", r"\g<the_word>\g<0>"),
        ("a", "$1 $"),
        ("a", r"\\ \n \-"),
        ("b$", "!"),
        (r"b\Z", "!"),
        (r"\w+", "w"),
        ("[a&&[]", "_"),
        ("[^]a]", "_"),
        ("a{,1}b|{", "_"),
        ("(?i)A(?#note)", ""),
        ("x*", "-"),
    ],
)
def test_rules_match_python_regex_semantics(spark, regex, replacement):
    texts = ["3tie", "aab", "ab\n", "ab\r", "a", "é&[]{", "", "axb"]
    rules = [Rule(1, regex, replacement)]
    expected = [re.sub(regex, replacement, text) for text in texts]
    assert (
        evaluate(spark, lambda text: apply_rewrite_rules(text, rules), texts)
        == expected
    )
    dictionary = Dictionary(spark, {text: text for text in texts}).rewritten(rules)
    assert [label for _, label in dictionary.table.frame.collect()] == expected


@pytest.mark.parametrize("regex", ["^(new)?|x", r"\W"])
def test_rule_results_match_for_in_memory_and_distributed_dictionaries(spark, regex):
    aliases = {"drive": "xDrive", "xd": "Cafe\u0301 x", "d": "D"}
    aliases_df = create_local_frame(
        spark, list(aliases.items()), "key string, label string"
    )
    raw_df = create_local_frame(
        spark, [("Drive",), ("xd",), ("x-d",), ("d",)], "model string"
    )
    in_memory_df, distributed_df = (
        canonicalize_model(
            raw_df, Dictionary(spark, labels), [Rule(1, regex, "")], into="clean"
        )
        for labels in (aliases, aliases_df)
    )
    cleaned = dict(in_memory_df.collect())
    assert cleaned == dict(distributed_df.collect())
    assert cleaned["xd"] == cleaned["x-d"] and None not in cleaned.values()


def test_edition_supports_large_number_of_rules(spark):
    entries_df = spark.range(10_001).selectExpr(
        f"'{MODEL_RULES}' AS dictionary_name",
        "id AS entry_no",
        "'^' || id || '$' AS key",
        "string(id + 1) AS label",
    )
    rules = Edition.from_entries(entries_df).rules
    assert evaluate(spark, lambda text: apply_rewrite_rules(text, rules), ["0"]) == [
        "10001"
    ]


def test_replacement_allows_literal_digit_after_backreference(spark):
    rules = [Rule(1, "(u)x", r"\15")]
    assert evaluate(spark, lambda text: apply_rewrite_rules(text, rules), ["ux"]) == [
        "u5"
    ]


@pytest.mark.parametrize("n_rules", [0, 3, 5 * MAX_NESTED_RULES])
def test_rules_are_applied_sequentially(spark, n_rules):
    rules = [Rule(i, f"^{i}$", str(i + 1)) for i in range(n_rules)]
    assert evaluate(
        spark, lambda text: apply_rewrite_rules(text, rules), ["0", None]
    ) == [str(n_rules), None]
    without_third_rule = evaluate(
        spark, lambda text: apply_rewrite_rules(text, rules, F.lit(2)), ["0"]
    )
    assert without_third_rule == [str(min(n_rules, 2))]


@pytest.mark.parametrize(
    "regex, replacement",
    [
        ("(", ""),
        ("(a)", r"\2"),
        ("a", "\\"),
        ("a", r"\q"),
        ("(a)?(?(1)b)", ""),
        ("a", None),
    ],
)
def test_invalid_rule_error_includes_rule_number(regex, replacement):
    with pytest.raises(InvalidRule, match="Rule 17"):
        Rule(17, regex, replacement)


def test_sql_literal_round_trips_special_characters(spark):
    texts = ["plain_name.1", "it's", "back\\slash", "${env:HOME}", "Ž\n", ""]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
