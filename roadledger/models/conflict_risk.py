"""Predict each road section's probability of a new conflict in the coming month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from roadledger.functions.times import month_number
from roadledger.schema import SEEN, is_conflict
from roadledger.session import checkpoint


def predict_section_conflict_risk(
    archive: DataFrame, month: date, training_months: int = 6
) -> DataFrame:
    """Predict each known section's ``risk`` of a conflict in ``month``, using only earlier data.

    Each of the preceding ``training_months`` provides one example per section: its prior history, labelled
    with whether a conflict followed. A logistic regression is fitted on these examples. If they all have
    the same label, the risk falls back to the Laplace-smoothed positive rate.
    """
    panel = checkpoint(_build_section_histories(archive, month, training_months))
    training_df = panel.filter(col("target") > 0)
    scoring_df = panel.filter(col("target") == 0)
    n_examples, n_positive = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5).fit(training_df)
        scored = model.transform(scoring_df).withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    else:
        scored = scoring_df.withColumn("risk", lit((n_positive + 1) / (n_examples + 2)))
    return scored.select(
        "seccion", "n_past_conflicts", F.round("risk", 6).alias("risk")
    )


def _build_section_histories(
    archive: DataFrame, month: date, training_months: int
) -> DataFrame:
    """Build one row per section and ``target`` month (counted back from ``month``) for which it has prior history."""
    age, target = col("age"), col("target")
    monthly_counts = (
        archive.withColumn("age", month_number(lit(month)) - month_number(col(SEEN)))
        .filter(col("seccion").isNotNull() & (age > 0))
        .groupBy("seccion", "age")
        .agg(
            count_if(is_conflict()).alias("conflicts"),
            count_if(~is_conflict()).alias("others"),
        )
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    histories = (
        monthly_counts.withColumn(
            "target", explode(sequence(lit(0), least(age, lit(training_months))))
        )
        .groupBy("seccion", "target")
        .agg(
            (F.max(age) - target).alias("months_known"),
            sum_if("conflicts", age > target).alias("n_past_conflicts"),
            sum_if("conflicts", age.between(target + 1, target + 2)).alias(
                "n_recent_conflicts"
            ),
            sum_if("others", age > target).alias("n_past_others"),
            (sum_if("conflicts", age == target) > 0).cast("double").alias("label"),
        )
        .filter(col("months_known") > 0)
    )
    log_monthly_rates = [
        log((col(name) + 1) / col("months_known"))
        for name in ("n_past_conflicts", "n_past_others")
    ]
    features = array(*log_monthly_rates, log1p("n_recent_conflicts"))
    return histories.select(
        "seccion",
        "target",
        "n_past_conflicts",
        "label",
        array_to_vector(features).alias("features"),
    )
