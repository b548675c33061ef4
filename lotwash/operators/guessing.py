"""Impute a missing label with the mode of the training rows that share its categorical features."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers, quoted
from lotwash.operators.lookup import lookup
from lotwash.workspace import measure

# Groups with fewer training rows than this fall back to a coarser group.
MIN_GROUP_ROWS = 8


class ModeImputer:
    """Decision table of the most frequent ``label`` for each combination of ``features`` values.

    Labels are counted for every subset of the features, so rows with missing or unseen values still
    get a prediction. Features are in priority order: among a row's groups that are large enough,
    the one that retains the earliest features is used.
    """

    def __init__(self, train: DataFrame, label: str, features: Sequence[Column]):
        self._clues = F.array(*(feature.cast("string") for feature in features))
        self._subsets = ", ".join(
            f"array({', '.join(subset)})"
            for subset in product(
                *((f"_clues[{i}]", "string(NULL)") for i in range(len(features)))
            )
        )
        grouped = train.groupBy(
            self._clues.alias("_clues"), F.col(quoted(label)).alias("label")
        )
        self._table = measure(
            self._groups(grouped.count().where("label IS NOT NULL"))
            .groupBy("group", "label")
            .agg(F.expr("sum(count) AS n"))
            .groupBy("group")
            .agg(F.expr("min((-n, label)).label AS label"), F.expr("sum(n) AS n_rows"))
            .withColumn("dropped", F.transform("group", F.isnull))
            .where(f"n_rows >= {MIN_GROUP_ROWS} OR array_min(dropped)")
        )

    def guess(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``, breaking ties by label sort order.

        The prediction is null only if no training row had a label.
        """
        with_features = df.withColumn("_clues", self._clues)
        predictions = (
            lookup(
                self._groups(with_features.select("_clues").distinct()),
                self._table,
                ["group"],
                "inner",
            )
            .groupBy("_clues")
            .agg(F.expr("min_by(label, dropped)").alias(output_col))
        )
        return lookup(with_features, predictions, ["_clues"]).select(
            *quote_identifiers([*df.columns, output_col])
        )

    def _groups(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(array_distinct(array({self._subsets}))) AS group"
        )
