"""Predict the cause of incidents that have no recorded cause."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
)

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.models.features import attribute_tokens, build_vectorizer
from roadledger.schema import SEEN
from roadledger.session import checkpoint

# Placeholder values the feed uses for a missing cause.
_MISSING_CAUSE_VALUES = ("", "sin causa anotada")

# Exclude closure hours, detours and restrictions: they mostly duplicate the status, so naive Bayes would double-count it.
_ATTRIBUTES = ("estado", "clima", "tipo_de_carretera", "trabajos_de_conservacion_vial")


def has_cause() -> Column:
    """Return whether the row has a recorded cause. Never null."""
    return col("evento").isNotNull() & ~col("evento").isin(*_MISSING_CAUSE_VALUES)


def fit(labelled: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on incident attributes and the words in ``sector``. Return None for empty input."""
    examples = checkpoint(
        labelled.select("evento", _feature_tokens()).groupBy("evento", "tokens").count()
    )
    if examples.isEmpty():
        return None
    label_indexer = StringIndexer(
        inputCol="evento", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    classifier = NaiveBayes(smoothing=0.5, weightCol="count")
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_evento",
        labels=label_indexer.labelsArray[0],
    )
    return Pipeline(stages=[build_vectorizer(), classifier, label_decoder]).fit(
        label_indexer.transform(examples)
    )


def predict(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """Return each row's recorded ``evento`` and its ``predicted_evento``, which is null if ``model`` is None."""
    tokenized = incidents.select("row_id", "evento", _feature_tokens())
    scored = (
        model.transform(tokenized)
        if model
        else tokenized.withColumn("predicted_evento", lit(None).cast("string"))
    )
    return scored.select("row_id", "evento", "predicted_evento")


def infer_missing_cause(archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the labelled rows seen before ``cutoff``, and predict the cause of all other rows.

    Later rows with a recorded cause are also scored, and serve as a holdout set for evaluating the model.
    """
    is_training_row = has_cause() & (col(SEEN) < timestamp_ntz_lit(cutoff))
    return predict(
        fit(archive.filter(is_training_row)), archive.filter(~is_training_row)
    )


def _words(column: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(col(column), lit(""))), lit(r"\p{L}{3,}+"), 0
    )


def _feature_tokens() -> Column:
    # Exclude the section's place names, which describe the incident's location rather than its cause.
    return concat(
        attribute_tokens(_ATTRIBUTES), array_except(_words("sector"), _words("seccion"))
    ).alias("tokens")
