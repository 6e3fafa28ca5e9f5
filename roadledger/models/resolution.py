"""Predict the duration of newly reported incidents."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, floor, greatest, lit, log1p

from roadledger.functions.times import hours_between, timestamp_ntz_lit
from roadledger.models.features import attribute_tokens, build_vectorizer
from roadledger.plans.durations import filter_resolved
from roadledger.schema import END, SEEN, START, TEXT_COLUMNS
from roadledger.session import checkpoint

# Low-cardinality features that are available as soon as an incident is reported.
_ATTRIBUTES = (
    *(name for name in TEXT_COLUMNS if name not in ("seccion", "sector")),
    "age",
)


def fit(archive: DataFrame, cutoff: datetime) -> PipelineModel | None:
    """Train a model on the incidents resolved before ``cutoff``, or return None if there are none.

    The hours before an incident was first seen are already known, so the model is a ridge regression on
    the log of the remaining hours. Incidents with identical features are first aggregated into one
    weighted example, so the archive is scanned only once.
    """
    history = filter_resolved(archive).filter(
        (col(END) > col(SEEN)) & (col(END) < timestamp_ntz_lit(cutoff))
    )
    log_hours = log1p(hours_between(col(SEEN), col(END)))
    grouped = (
        _with_age(history)
        .groupBy(*_ATTRIBUTES)
        .agg(avg(log_hours).alias("label"), count("*").alias("n"))
    )
    examples = checkpoint(
        grouped.select(attribute_tokens(_ATTRIBUTES).alias("tokens"), "label", "n")
    )
    if examples.isEmpty():
        return None
    # Spark solves the normal equations for small feature counts, and otherwise iterates to the same optimum.
    regression = LinearRegression(solver="auto", regParam=0.02, weightCol="n")
    return Pipeline(stages=[build_vectorizer(), regression]).fit(examples)


def predict(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """Return ``predicted_hours`` from start to end for each ``row_id``.

    Without a model, falls back to the hours elapsed when the incident was first seen.
    """
    features = _with_age(incidents).select(
        "row_id", "known_hours", attribute_tokens(_ATTRIBUTES).alias("tokens")
    )
    scored = (
        model.transform(features)
        if model
        else features.withColumn("prediction", lit(0.0))
    )
    total_hours = col("known_hours") + greatest(expm1("prediction"), lit(0.0))
    return scored.select("row_id", F.round(total_hours, 4).alias("predicted_hours"))


def predict_resolution_hours(archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the incidents resolved before ``cutoff`` and score those first seen at or after it."""
    return predict(
        fit(archive, cutoff), archive.filter(col(SEEN) >= timestamp_ntz_lit(cutoff))
    )


def _with_age(incidents: DataFrame) -> DataFrame:
    """Add ``known_hours``, the hours elapsed when each incident was first seen, and its log-scale bucket ``age``."""
    with_hours = incidents.withColumn(
        "known_hours", greatest(hours_between(col(START), col(SEEN)), lit(0.0))
    )
    return with_hours.withColumn("age", floor(log1p("known_hours")))
