"""Learn a dictionary from raw spellings, without labelled data.

Data entry is modelled as a noisy channel. For each error type, a given variant accounts for at most
a fixed share of a name's listings. A key is *explained* by a more frequent key if it is such a
variant and its count is within that limit. Frequent, unexplained keys are the canonical names.
Explained keys become aliases, and errors that recur across many names become rewrite rules. Each
name is evaluated on its own evidence, regardless of its length or the size of the table.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotwash.functions.names import quoted
from lotwash.functions.rules import Rule, apply_rewrite_rules
from lotwash.functions.text import (
    KEY_CHARACTERS,
    normalize_key,
    normalize_words,
    normalize_whitespace,
)
from lotwash.operators.cleaning import count_spellings
from lotwash.operators.columns import union_by_name, union_labelled
from lotwash.operators.lookup import lookup
from lotwash.operators.similarity import prefix_join, edit_distance_join
from lotwash.workspace import checkpoint, measure, run_concurrently

# Maximum share of a name's listings for a single variant, by error type. Whole words and short
# tokens, as in "Comet Estate" or "3 Tier", usually distinguish models, so their shares are low.
MISSPELLING_SHARES = {
    "cut_inside_word": 0.1,
    "typo": 0.02,
    "look_alike": 0.02,
    "leading_words": 0.01,
    "abbreviation": 0.005,
    "trailing_words": 0.002,
    "cut_after_word": 0.002,
    "unlikely_typo": 0.002,
}

# Allow for sampling noise: a variant may exceed its share by one listing plus two standard deviations.
_NOISE_THRESHOLD_SQL = "most_rows + 1 + 2 * sqrt(most_rows)"

# Digits that are typed in place of the letters they resemble.
HOMOGLYPHS = {"0": "o", "1": "l", "3": "e", "5": "s"}

# Minimum number of listings for a canonical name.
MIN_NAME_ROWS = 3

# Minimum share of a name's listings under one owner. Placeholders like "tbc" occur under all owners.
MIN_OWNER_SHARE = 0.5

# Minimum number of distinct names that must support a rule. Rarer errors are kept as aliases.
MIN_RULE_NAMES = 5

# Number of candidate rules validated against the canonical names in one pass.
_RULES_PER_TRIAL = 200


@dataclass(frozen=True)
class LearnedDictionary:
    """The learned aliases and rules, and the keys that remain unresolved.

    ``aliases`` has ``key``, ``label``, ``evidence`` and ``n_rows``; ``rule_support`` holds each
    rule's evidence and row count. ``unresolved`` has the ``key``, most frequent ``spelling`` and
    ``n_rows`` of every unlabelled key. Its null key covers spellings that normalize to no key.
    """

    aliases: DataFrame
    rules: list[Rule]
    rule_support: list[tuple[str, int]]
    unresolved: DataFrame


def learn_dictionary(
    df: DataFrame,
    column: str,
    owner: str | None = None,
    key_characters: str = KEY_CHARACTERS,
    with_rules: bool = True,
) -> LearnedDictionary:
    """Learn aliases and rules for a text ``column``. A name's label is its most frequent spelling.

    ``owner`` is an optional parent column in which each canonical name has a single value, such as
    the brand of a model.
    """
    keys = measure(_aggregate_keys(df, column, owner, key_characters))
    non_null_keys = keys.spread().where("key IS NOT NULL")
    candidates = non_null_keys.where(
        f"n_rows >= {MIN_NAME_ROWS} AND owner_share >= {MIN_OWNER_SHARE}"
    )
    share_cases = " ".join(
        f"WHEN '{error_type}' THEN {share}D"
        for error_type, share in MISSPELLING_SHARES.items()
    )
    explained = checkpoint(
        _find_variants(non_null_keys, candidates)
        .selectExpr("*", f"base_rows * CASE evidence {share_cases} END AS most_rows")
        .where(
            f"n_rows < base_rows AND n_rows < greatest({_NOISE_THRESHOLD_SQL}, {MIN_NAME_ROWS})"
        )
    )
    canonical_names = measure(
        candidates.join(explained, "key", "anti").select("key", "label", "n_rows")
    )
    labels = canonical_names.viewed(
        canonical_names.frame.selectExpr("key AS base", "label")
    )
    variants = lookup(explained, labels, ["base"], how="inner")
    proposals = _propose_rules(variants, canonical_names.frame) if with_rules else []
    rules = [Rule(rule_no, *row.rule) for rule_no, row in enumerate(proposals, start=1)]
    support = [(row.evidence, row.n_rows) for row in proposals]
    aliases = checkpoint(_build_aliases(variants, canonical_names.frame, rules))
    unresolved = (
        keys.frame.where("n_rows > 0")
        .withColumn("rewritten", apply_rewrite_rules(F.col("key"), rules))
        .join(aliases.selectExpr("key AS rewritten"), "rewritten", "anti")
        .selectExpr("key", "label AS spelling", "n_rows")
    )
    return LearnedDictionary(aliases, rules, support, unresolved)


def _build_aliases(
    variants: DataFrame, canonical_names: DataFrame, rules: list[Rule]
) -> DataFrame:
    """Map each key, after rewrite rules, to the label of its most likely canonical name."""
    return (
        variants.groupBy("key", "n_rows")
        .agg(F.expr("max(struct(most_rows, label, evidence)) AS source"))
        .select("key", "source.label", "n_rows", "source.evidence")
        .union(canonical_names.selectExpr("*", "'name'"))
        .groupBy(apply_rewrite_rules(F.col("key"), rules).alias("key"))
        .agg(
            F.expr("max(struct(evidence = 'name', n_rows, label, evidence)) AS best"),
            F.expr("sum(n_rows) AS n_rows"),
        )
        .select("key", "best.label", "best.evidence", "n_rows")
    )


def _aggregate_keys(
    df: DataFrame, column: str, owner: str | None, key_characters: str
) -> DataFrame:
    """Return each ``key`` with ``n_rows`` and its most frequent spelling as ``label``.

    ``words`` is the tokenized label. ``owner_share`` is the share of the key's most frequent owner
    among its rows with a non-null owner.
    """
    word_pattern = f"[{key_characters}&&[^+]]+|[+]"
    pairs = df.selectExpr(quoted(column), quoted(owner) if owner else "string(NULL)")
    return (
        count_spellings(pairs.toDF("text", "owner"), ["text", "owner"])
        .select(
            normalize_key("text", key_characters),
            normalize_whitespace("text"),
            normalize_words("owner"),
            "n_rows",
        )
        .toDF("key", "spelling", "owner", "n_rows")
        .groupingSets(
            [["key", "spelling"], ["key", "owner"]], "key", "spelling", "owner"
        )
        .agg(F.expr("sum(n_rows) AS n"))
        .selectExpr(
            "*", "nvl2(spelling, n, NULL) AS n_spelt", "nvl2(owner, n, NULL) AS n_owned"
        )
        .groupBy("key")
        .agg(
            F.expr("sum(n_spelt) AS n_rows"),
            F.expr(
                "min_by(spelling, nvl2(spelling, struct(-n, spelling), NULL)) AS label"
            ),
            F.expr("coalesce(max(n_owned) / sum(n_owned), 1) AS owner_share"),
        )
        .withColumn(
            "words", F.regexp_extract_all(F.lower("label"), F.lit(word_pattern), 0)
        )
    )


def _find_variants(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each ``key`` to every candidate ``base`` it could be a misspelling of, per error type."""
    bases = candidates.selectExpr(
        "key AS base", "n_rows AS base_rows", "words AS base_words"
    )
    matchers = (
        _truncation_variants,
        _extra_word_variants,
        _typo_variants,
        _homoglyph_variants,
        _abbreviation_variants,
    )
    matches = run_concurrently(
        keys.sparkSession, [partial(matcher, keys, bases) for matcher in matchers]
    )
    return union_by_name(
        df.select("key", "n_rows", "base", "base_rows", "evidence") for df in matches
    )


def _word_boundary_sql(words: str, prefix: str) -> str:
    """Build SQL that checks whether the length of ``prefix`` falls on a boundary in ``words``."""
    merge_sql = f"(n, word) -> if(n < length({prefix}), n + length(word), n)"
    return f"aggregate({words}, 0, {merge_sql}) = length({prefix})"


def _truncation_variants(keys: DataFrame, bases: DataFrame) -> DataFrame:
    evidence = f"if({_word_boundary_sql('base_words', 'key')}, 'cut_after_word', 'cut_inside_word')"
    truncated = prefix_join(bases, "base", keys.select("key", "n_rows"), "key")
    return truncated.selectExpr("*", f"{evidence} AS evidence")


def _extra_word_variants(keys: DataFrame, bases: DataFrame) -> DataFrame:
    trailing = prefix_join(keys, "key", bases, "base").where(
        _word_boundary_sql("words", "base")
    )
    leading = _match_word_suffixes(keys, bases, "base")
    return union_labelled(
        {"trailing_words": trailing, "leading_words": leading}, "evidence"
    )


def _match_word_suffixes(
    keys: DataFrame, bases: DataFrame, suffix_col: str
) -> DataFrame:
    pairs = prefix_join(keys, "reverse(key)", bases, f"reverse({suffix_col})")
    return pairs.where(_word_boundary_sql("reverse(words)", suffix_col))


def _typo_variants(keys: DataFrame, bases: DataFrame) -> DataFrame:
    """Match keys to bases by edit distance.

    A typo is unlikely if it takes two edits, adds a word, or changes a short name or token.
    """
    keeps_short_tokens = (
        "forall(base_words, word -> length(word) > 3 OR array_contains(words, word))"
    )
    is_transposition = "sort_array(split(key, '')) = sort_array(split(base, ''))"
    is_single_edit = "edit_distance = 1 AND length(base) >= 5"
    is_likely = (
        f"{is_single_edit} AND size(words) <= size(base_words) AND {keeps_short_tokens}"
    )
    return (
        edit_distance_join(keys, "key", bases.where("length(base) >= 3"), "base", 2)
        .where(
            f"edit_distance = 1 OR (edit_distance = 2 AND (length(base) >= 7 OR {is_transposition}))"
        )
        .selectExpr("*", f"if({is_likely}, 'typo', 'unlikely_typo') AS evidence")
    )


def _homoglyph_variants(keys: DataFrame, bases: DataFrame) -> DataFrame:
    digits = "".join(HOMOGLYPHS)
    letters = "".join(HOMOGLYPHS.values())
    translated = keys.selectExpr(
        "*",
        f"translate(key, '{digits}', '{letters}') AS base",
        "'look_alike' AS evidence",
    )
    return lookup(translated.where("base != key"), bases, ["base"], how="inner")


def _abbreviation_variants(keys: DataFrame, bases: DataFrame) -> DataFrame:
    """Match multi-word names with vowels dropped from the last word, allowing extra leading words."""
    abbreviations = bases.where("size(base_words) > 1").selectExpr(
        "base",
        "base_rows",
        "array_join(slice(base_words, 1, size(base_words) - 1), '')"
        " || regexp_replace(element_at(base_words, -1), '(?<=.)[aeiou]', '') AS ending",
    )
    matches = _match_word_suffixes(
        keys, abbreviations.where("ending != base"), "ending"
    )
    return matches.selectExpr("*", "'abbreviation' AS evidence")


def _propose_rules(variants: DataFrame, canonical_names: DataFrame) -> list[Row]:
    """Propose rules for errors common to many names, rejecting any that alter a canonical key or label.

    Leading words are removed by literal match, trailing words by the character classes of their
    first few characters, and homoglyph digits are replaced with the corresponding letter.
    """
    suffix_mask = "regexp_replace(substring(key, length(base) + 1, 3), '[^0-9]', 'L')"
    suffix_pattern = (
        f"replace(regexp_replace({suffix_mask}, '[0-9]', '[0-9]'), 'L', '[a-z+]')"
    )
    digit_pos = "regexp_instr(key, '(?<=[a-z])[0-9]')"
    digit = f"substring(key, {digit_pos}, 1)"
    letter = f"substring(base, {digit_pos}, 1)"
    rule_sql = rf"""
        CASE WHEN evidence = 'leading_words'
                 THEN array('^' || replace(left(key, length(key) - length(base)), '+', '[+]'), '')
             WHEN evidence = 'trailing_words' THEN array({suffix_pattern} || '.*', '')
             WHEN evidence = 'look_alike' AND replace(key, {digit}, {letter}) = base
                 THEN array('([a-z])' || {digit} || '([a-z]|$)', r'\g<1>' || {letter} || r'\2')
        END"""
    candidate_rules = (
        variants.groupBy(F.expr(f"{rule_sql} AS rule"), "evidence")
        .agg(F.expr("count(DISTINCT base) AS n_names"), F.expr("sum(n_rows) AS n_rows"))
        .where(f"rule IS NOT NULL AND n_names >= {MIN_RULE_NAMES}")
        .orderBy(F.desc("n_rows"), "rule")
        .collect()
    )
    names_df = canonical_names.selectExpr("explode(array(key, label)) AS name")
    name = F.col("name")
    safe_rules = []
    for batch in batched(candidate_rules, _RULES_PER_TRIAL):
        checks = [
            F.bool_or(apply_rewrite_rules(name, [Rule(0, *row.rule)]) != name)
            for row in batch
        ]
        safe_rules += [
            row
            for row, alters_name in zip(batch, names_df.select(checks).first())
            if not alters_name
        ]
    return safe_rules
