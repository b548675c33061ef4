"""Score document quality with an additive model trained on labelled documents."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.additive import AdditiveModel
from lotwash.llm.arrays import Ragged
from lotwash.llm.tasks import Columns, map_texts, make_text_udf
from lotwash.llm.text_features import FEATURES, extract_text_features
from lotwash.operators.columns import require_columns
from lotwash.operators.lookup import lookup


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
) -> AdditiveModel:
    """Fit a model to the binary ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    Trains on at most ``max_examples`` full texts, sampled by a hash of their ids. Only their
    features are collected to the driver. Labels that are null, are not 0 or 1, or have a null id
    are ignored. Duplicate labels and documents count once, and conflicting labels are both used.
    """
    require_columns(docs, ["doc_id", "text"])
    require_columns(labels, ["doc_id", label])
    valid_labels = labels.select(
        F.col("doc_id").cast("long"),
        F.col(label).cast("double").alias("label"),
        F.expr(f"shiftrightunsigned(xxhash64(doc_id), 11) / {2**53}D AS turn"),
    ).where("doc_id IS NOT NULL AND label IN (0, 1)")
    downsampled = valid_labels.where(
        F.col("turn") * valid_labels.count() < 2 * max_examples
    )
    sampled_labels = downsampled.distinct().orderBy("turn", "label").limit(max_examples)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    schema = "turn double, label double, features array<float>"
    featurized = map_texts(
        lookup(texts, sampled_labels, ["doc_id"], "inner"), _featurize_examples, schema
    ).distinct()
    examples = featurized.orderBy(featurized.columns).limit(max_examples).toArrow()
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return AdditiveModel.fit(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5).

    The score depends only on the text, and null text is treated as empty. Every row is scored,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no rows. Long texts are scored in full, using about 35 bytes of task memory per character.
    """
    require_columns(docs, ["doc_id", "text"])
    score_udf = make_text_udf(
        docs.sparkSession, partial(_predict_scores, model), "score double"
    )
    scored = docs.select(
        "doc_id", score_udf(F.col("text").cast("string"))["score"].alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def _featurize_examples(texts: list[str], rows: pa.RecordBatch) -> Columns:
    features = Ragged.from_matrix(extract_text_features(texts))
    return {"turn": rows["turn"], "label": rows["label"], "features": features}


def _predict_scores(model: AdditiveModel, texts: list[str]) -> Columns:
    return {"score": model.probabilities(extract_text_features(texts))}
