"""Lookup dictionaries and editions. An edition is one version of all dictionaries and rules.

Whether loaded from tables or JSON documents, they are represented as *entries*, a DataFrame of
``dictionary_name``, ``entry_no``, ``key`` and ``label``. Rules use the same schema, with the
pattern as the key and the replacement as the label.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.rules import Rule, apply_rewrite_rules
from lotwash.operators.lookup import lookup
from lotwash.workspace import Measured, measure

BRAND_ALIASES = "brand_aliases"
MODEL_ALIASES = "model_aliases"
MODEL_RULES = "model_rules"
MODEL_BRANDS = "model_brands"
EDITION_PARTS = (BRAND_ALIASES, MODEL_ALIASES, MODEL_RULES, MODEL_BRANDS)

# An edition within both limits is inlined in the query plan. A larger one stays distributed.
MAX_HELD_ENTRIES = 10_000
MAX_HELD_ENTRY_BYTES = 1024


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest ``label`` per dictionary and ``key``, even if null. Rules are excluded."""
    return (
        entries.where(f"dictionary_name != '{MODEL_RULES}'")
        .groupBy("dictionary_name", "key")
        .agg(F.expr("max_by(label, entry_no) AS label"))
    )


class Dictionary:
    """A lookup table from unique keys to labels, backed by a mapping or a DataFrame of any size."""

    def __init__(
        self, spark: SparkSession, labels: Mapping[str, str | None] | DataFrame
    ):
        self._spark = spark
        self._labels = labels
        self._rewrites: dict[tuple, dict[str | None, str | None]] = {}

    @property
    def held_keys(self) -> list[str]:
        """The keys available on the driver without a query; empty if backed by a DataFrame."""
        return [] if isinstance(self._labels, DataFrame) else list(self._labels)

    @cached_property
    def table(self) -> Measured:
        """The ``key`` and ``label`` columns, with size statistics."""
        if isinstance(self._labels, DataFrame):
            return measure(self._labels.select("key", "label"))
        return self._held_table(key=self._labels.keys(), label=self._labels.values())

    def rewritten(self, rules: Sequence[Rule]) -> "Dictionary":
        """Return a new dictionary with ``rules`` applied to every label."""
        if isinstance(self._labels, DataFrame):
            labels = self.table.frame.withColumn(
                "label", apply_rewrite_rules(F.col("label"), rules)
            )
        else:
            rewrites = self._held_after(rules)
            labels = {
                key: rewrites.get(label, label) for key, label in self._labels.items()
            }
        return Dictionary(self._spark, labels)

    def held_keys_untouched_by(self, rules: Sequence[Rule]) -> list[str]:
        """Return the ``held_keys`` that ``rules`` leave unchanged."""
        rewrites = self._held_after(rules) if self.held_keys else {}
        return [key for key in self.held_keys if key not in rewrites]

    def named(self, key: str, label: str) -> Measured:
        """Return the table with its columns renamed for a lookup join."""
        return self.table.renamed(key, label)

    def chained(self, other: "Dictionary") -> Measured:
        """Pre-join ``other`` on ``label`` to add ``next_label``, saving a lookup later."""
        if isinstance(self._labels, DataFrame) or isinstance(other._labels, DataFrame):
            joined_df = lookup(
                self.table.frame, other.named("label", "next_label"), ["label"]
            )
            return measure(joined_df.select("key", "label", "next_label"))
        labels = self._labels.values()
        next_labels = [other._labels.get(label) for label in labels]
        return self._held_table(
            key=self._labels.keys(), label=labels, next_label=next_labels
        )

    def _held_after(self, rules: Sequence[Rule]) -> dict[str | None, str | None]:
        """Evaluate ``rules`` in Spark and map each changed key or label to its rewritten value."""
        cache_key = tuple((rule.regex, rule.replacement) for rule in rules)
        if cache_key not in self._rewrites:
            texts_df = self._held_table(
                text=list({*self._labels, *self._labels.values()})
            ).frame
            pairs = (
                texts_df.select(
                    "text", apply_rewrite_rules(F.col("text"), rules)
                ).collect()
                if rules
                else []
            )
            self._rewrites[cache_key] = {
                text: rewritten for text, rewritten in pairs if text != rewritten
            }
        return self._rewrites[cache_key]

    def _held_table(self, **columns: Iterable[str | None]) -> Measured:
        arrow_table = pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
        return Measured(
            self._spark.createDataFrame(arrow_table),
            arrow_table.num_rows,
            arrow_table.nbytes,
        )


@dataclass(frozen=True)
class Edition:
    """Brand and model aliases, model rules, the model-to-brand lookup and their source ``entries``."""

    brands: Dictionary
    models: Dictionary
    rules: list[Rule]
    parents: Dictionary
    entries: DataFrame

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Edition":
        """Build an edition, deduplicating keys and validating rules. Missing parts are empty."""
        labels, rules = _collect_if_small(entries) or _load_distributed(entries)
        brands, models, model_brands = (
            Dictionary(entries.sparkSession, labels[name])
            for name in (BRAND_ALIASES, MODEL_ALIASES, MODEL_BRANDS)
        )
        validated_rules = [Rule(rule.entry_no, rule.key, rule.label) for rule in rules]
        return cls(brands, models, validated_rules, model_brands, entries)

    @cached_property
    def resolved_models(self) -> Measured:
        """A lookup table from model ``key`` to its rewritten ``label`` and that label's brand."""
        return self.models.rewritten(self.rules).chained(self.parents)


def _collect_if_small(entries: DataFrame) -> tuple[dict, list] | None:
    """Collect labels and rules to the driver, or return None if the edition is too large."""
    size_sql = "octet_length(concat_ws('', key, label))"
    size_capped_df = entries.selectExpr(
        f"if({size_sql} <= {MAX_HELD_ENTRY_BYTES}, struct(*), NULL)"
    )
    collected = [
        row[0] for row in size_capped_df.coalesce(1).take(MAX_HELD_ENTRIES + 1)
    ]
    if len(collected) > MAX_HELD_ENTRIES or None in collected:
        return None
    collected.sort(key=lambda entry: entry.entry_no)
    labels = {
        name: {
            e.key: e.label
            for e in collected
            if e.dictionary_name == name and e.key is not None
        }
        for name in EDITION_PARTS
    }
    return labels, [
        entry for entry in collected if entry.dictionary_name == MODEL_RULES
    ]


def _load_distributed(entries: DataFrame) -> tuple[dict, list]:
    latest_df = get_latest_entries(entries)
    labels = {
        name: latest_df.where(f"dictionary_name = '{name}'") for name in EDITION_PARTS
    }
    ordered_rules_df = entries.where(f"dictionary_name = '{MODEL_RULES}'").orderBy(
        "entry_no"
    )
    # Rules are always collected, because each becomes an expression in the query plan.
    return labels, ordered_rules_df.collect()
