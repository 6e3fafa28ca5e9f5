"""Incident change history from the polls, which the archive's single static row per incident does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lead, when

from roadledger.functions.times import hours_between
from roadledger.schema import KEY


def premature_closures(runs: DataFrame) -> DataFrame:
    """Find the incidents in ``presence_runs`` output that were reported again after the archive closed them."""
    is_first_run = col("run_no") == 1
    return (
        runs.groupBy(*KEY)
        .agg(
            F.min("ended_at").alias("closed_at"),
            F.max("last_poll").alias("last_seen"),
            count_if(~is_first_run).alias("n_returns"),
            F.sum(when(~is_first_run, col("n_polls"))).alias("n_polls_lost"),
            bool_or(col("ended_at").isNull()).alias("still_reported"),
        )
        .filter(col("n_returns") > 0)
    )


def status_transitions(status_versions: DataFrame) -> DataFrame:
    """Count each status transition in the ``versions`` of ``estado``, with the mean hours in the prior status."""
    next_status = lead("estado").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return (
        status_versions.withColumn("to_estado", next_status)
        .filter(col("valid_to").isNotNull())
        .groupBy(col("estado").alias("from_estado"), "to_estado")
        .agg(
            count("*").alias("n_changes"),
            avg(hours_between(col("valid_from"), col("valid_to"))).alias(
                "mean_hours_before"
            ),
        )
    )
