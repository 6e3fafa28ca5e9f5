"""Factors associated with each incident cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def weather_lift(archive: DataFrame) -> DataFrame:
    """Compute the lift of each weather and cause pair: P(cause | weather) / P(cause)."""
    pair_counts = (
        archive.filter((col("clima") != "") & (col("evento") != ""))
        .groupBy("clima", "evento")
        .agg(count("*").alias("n_incidents"))
    )
    # The windows run over aggregated category pairs, not individual incidents.
    total = F.sum("n_incidents")
    share_of_weather = col("n_incidents") / total.over(Window.partitionBy("clima"))
    share_overall = (
        total.over(Window.partitionBy("evento")) / pair_counts.agg(total).scalar()
    )
    return pair_counts.withColumns(
        {"share_of_weather": share_of_weather, "lift": share_of_weather / share_overall}
    )
