"""Test approximate aggregations against exact results, and models against held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadledger.functions.times import timestamp_ntz_lit
from roadledger.models import (
    causes,
    conflict_risk,
    forecast,
    regions,
    repair,
    resolution,
)
from roadledger.plans import activity, places
from roadledger.queries import estimates, sql
from roadledger.queries.activity import DAILY_ACTIVE_COUNTS_SQL
from roadledger.queries.common import NOW, load_archive_table
from roadledger.queries.estimates import RISK_MONTH, TRAINING_CUTOFF
from roadledger.queries.feed import FLATTEN_EVENT_SQL
from roadledger.schema import END, SEEN
from tests.compare import assert_same_rows, run_sql
from tests.rows import CONFLICT, at, create_df, make_incident

DURATION_HOURS_SQL = f"{sql.seconds_between('fecha_reporte', 'fecha_fin')} / 3600"


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sample", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_rows(tables: str, statement: str) -> list[tuple]:
    return run_sql(tables, statement)[1]


def assert_close_counts(actual_df, expected: list[tuple]) -> None:
    """Assert that each group's total matches exactly and its distinct count is within 5% or 2 of the expected one."""
    estimated = {group: counts for group, *counts in actual_df.collect()}
    assert len(estimated) == len(expected)
    for group, total, distinct in expected:
        assert estimated[group] == [total, pytest.approx(distinct, rel=0.05, abs=2)]


def overwrite_column_since(archive_df, cutoff: datetime, column: str, value):
    """Set ``column`` to ``value`` in all rows first seen at or after ``cutoff``."""
    return archive_df.withColumn(
        column,
        when(col(SEEN) >= timestamp_ntz_lit(cutoff), value).otherwise(col(column)),
    )


def test_distinct_incidents(spark, tables):
    exact_sql = f"""
        SELECT fecha_consulta::DATE AS day, count(*), count(DISTINCT ({sql.KEYS}))
        FROM ({FLATTEN_EVENT_SQL}) GROUP BY ROLLUP (day)"""
    assert_close_counts(
        estimates.approx_distinct_incidents(spark, tables),
        query_rows(tables, exact_sql),
    )


def test_rolling_conflict_sites(spark, tables):
    exact_sql = f"""
        WITH used AS (
            SELECT *, fecha_reporte::DATE AS day FROM incident_archive WHERE {sql.MENTIONS_CONFLICT} AND {sql.IN_AREA})
        SELECT tick::DATE, count(day), count(DISTINCT (latitud, longitud)) FILTER (WHERE day IS NOT NULL)
        FROM {sql.noon_ticks("used")} LEFT JOIN used ON day BETWEEN tick::DATE - 29 AND tick::DATE GROUP BY tick"""
    assert_close_counts(
        estimates.approx_rolling_conflict_sites(spark, tables),
        query_rows(tables, exact_sql),
    )


def test_duration_quantiles(spark, tables):
    exact_sql = f"""
        SELECT date_trunc('month', fecha_reporte)::DATE, {sql.CLASS},
               list({sql.whole_seconds_between("fecha_reporte", "fecha_fin")})
        FROM incident_archive WHERE fecha_fin >= fecha_reporte GROUP BY ALL ORDER BY ALL"""
    actual = sorted(estimates.approx_duration_quantiles(spark, tables).collect())
    for row, (month, clase, durations) in zip(
        actual, query_rows(tables, exact_sql), strict=True
    ):
        assert row[:3] == (month, clase, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, duration in enumerate(sorted(durations), 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - quantile * row.n_closed) for rank in ranks)
                <= 0.01 * row.n_closed + 1
            )


def test_heavy_sections(spark, tables):
    exact_sql = f"""
        SELECT seccion, count(*) AS n, sum(count(*)) OVER () AS total
        FROM ({FLATTEN_EVENT_SQL}) GROUP BY seccion QUALIFY n >= total / 100"""
    assert_same_rows(
        estimates.approx_heavy_sections(spark, tables), query_rows(tables, exact_sql)
    )


def test_predicted_durations_beat_median_baseline_without_target_leakage(spark, sample):
    predicted = dict(estimates.predict_resolution_hours(spark, sample).collect())
    from_clause = "FROM incident_archive WHERE fecha_fin > fecha_consulta AND fecha_fin >= fecha_reporte"
    ((median,),) = query_rows(
        sample,
        f"SELECT median({DURATION_HOURS_SQL}) {from_clause} AND fecha_fin < DATE '2024-01-01'",
    )
    row_ids, hours = zip(
        *query_rows(
            sample,
            f"SELECT row_id, {DURATION_HOURS_SQL} {from_clause} AND fecha_consulta >= DATE '2024-01-01'",
        )
    )

    def mean_abs_log_error(predictions) -> float:
        return np.abs(np.log1p(predictions) - np.log1p(hours)).mean()

    assert mean_abs_log_error(
        [predicted[row_id] for row_id in row_ids]
    ) <= 0.85 * mean_abs_log_error(median)
    assert all(0 <= value < np.inf for value in predicted.values())
    masked_df = overwrite_column_since(
        load_archive_table(spark, sample), TRAINING_CUTOFF, END, None
    ).repartition(3)
    assert_same_rows(
        resolution.predict_resolution_hours(masked_df, TRAINING_CUTOFF),
        predicted.items(),
    )


def test_inferred_causes_beat_majority_baseline_without_target_leakage(spark, sample):
    inferred_df = estimates.infer_missing_cause(spark, sample)
    ((majority_class,),) = query_rows(
        sample,
        "SELECT mode(evento) FROM incident_archive WHERE fecha_consulta < DATE '2024-01-01'",
    )
    held_out = inferred_df.filter(causes.has_cause()).collect()
    accuracy = np.mean([row.evento == row.predicted_evento for row in held_out])
    assert (
        accuracy >= np.mean([row.evento == majority_class for row in held_out]) + 0.15
    )
    masked_df = overwrite_column_since(
        load_archive_table(spark, sample), TRAINING_CUTOFF, "evento", None
    ).repartition(3)
    assert_same_rows(
        causes.infer_missing_cause(masked_df, TRAINING_CUTOFF).drop("evento"),
        inferred_df.drop("evento"),
    )


def test_models_do_not_truncate_large_vocabularies(spark):
    def make_token(token_id: int) -> str:
        return "sitio" + "".join("abcdefghij"[int(digit)] for digit in str(token_id))

    def make_training_row(row_id: int, start) -> dict:
        description = " ".join(make_token(30 * row_id + offset) for offset in range(30))
        end = start + timedelta(hours=1 + 99 * (row_id % 2))
        return make_incident(
            row_id,
            start,
            end,
            evento="ab"[row_id % 2],
            sector=description,
            clima=make_token(row_id),
        )

    train_df = create_df(
        spark,
        "incident_archive",
        [make_training_row(row_id, at(-3000)) for row_id in range(1000)],
    )
    single_token_rows = [
        make_incident(n, at(0), evento="ab"[n // 30 % 2], sector=make_token(n))
        for n in range(30_000)
    ]
    inferred_df = causes.predict(
        causes.fit(train_df), create_df(spark, "incident_archive", single_token_rows)
    )
    assert inferred_df.filter("evento = predicted_evento").count() > 0.95 * 30_000
    predictions = resolution.predict(
        resolution.fit(train_df, TRAINING_CUTOFF), train_df
    ).collect()
    assert all(
        (row.predicted_hours > 14) == bool(row.row_id % 2) for row in predictions
    )


def test_models_handle_single_row_and_empty_training_sets(spark):
    test_row = make_incident(2, None, fecha_consulta=at(0), estado=None, seccion=None)
    one_example_df = create_df(
        spark,
        "incident_archive",
        [make_incident(1, at(-2_000), at(-1_990), evento="derrumbe"), test_row],
    )
    assert resolution.predict_resolution_hours(
        one_example_df, TRAINING_CUTOFF
    ).collect() == [(2, 10.0)]
    assert causes.infer_missing_cause(one_example_df, TRAINING_CUTOFF).collect() == [
        (2, None, "derrumbe")
    ]
    assert (
        0
        < conflict_risk.predict_section_conflict_risk(one_example_df, RISK_MONTH)
        .first()
        .risk
        < 0.5
    )

    no_examples_df = create_df(spark, "incident_archive", [test_row])
    assert resolution.predict_resolution_hours(
        no_examples_df, TRAINING_CUTOFF
    ).collect() == [(2, 0.0)]
    assert causes.infer_missing_cause(no_examples_df, TRAINING_CUTOFF).collect() == [
        (2, None, None)
    ]


def test_conflict_risk_ranks_sections_without_target_leakage(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    risks = estimates.predict_section_conflict_risk(spark, tables).collect()
    outcomes_sql = f"""
        SELECT seccion, {sql.count_where(f"{sql.IS_CONFLICT} AND fecha_consulta < DATE '2024-02-01'")},
               bool_or({sql.IS_CONFLICT} AND date_trunc('month', fecha_consulta) = DATE '2024-02-01')
        FROM incident_archive WHERE seccion IS NOT NULL GROUP BY ALL HAVING min(fecha_consulta) < DATE '2024-02-01'"""
    sections = sorted(query_rows(tables, outcomes_sql))
    assert [row[:2] for row in sorted(risks)] == [row[:2] for row in sections]
    scores = np.array([row.risk for row in sorted(risks)])
    had_conflict = np.array([row[2] for row in sections])
    area_under_curve = (
        np.sign(scores[had_conflict][:, None] - scores[~had_conflict]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.6 and 0 <= scores.min() <= scores.max() <= 1
    perturbed_df = overwrite_column_since(
        load_archive_table(spark, tables), datetime(2024, 2, 1), "estado", CONFLICT
    )
    assert_same_rows(
        conflict_risk.predict_section_conflict_risk(perturbed_df, RISK_MONTH), risks
    )


def assert_valid_clusters(rows) -> float:
    """Validate assignments and centroids, and return the ratio of within-cluster to total sum of squares."""
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [centroid for _, *centroid in sorted({row[3:] for row in rows})]
    )
    assert set(labels) == set(range(min(8, len(np.unique(points, axis=0))))) and len(
        centroids
    ) == len(set(labels))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        distances[range(len(rows)), labels], distances.min(axis=1), rtol=1e-9, atol=0
    )
    assert all(
        np.hypot(*(points[labels == n].mean(axis=0) - centroid)) < 0.1
        for n, centroid in enumerate(centroids)
    )
    return distances.min(axis=1).sum() / ((points - points.mean(axis=0)) ** 2).sum()


def test_clusters_are_compact_and_independent_of_partitioning(spark, tables):
    rows = estimates.cluster_conflict_locations(spark, tables).collect()
    assert assert_valid_clusters(rows) <= 0.25
    assert_same_rows(
        regions.cluster_conflicts(load_archive_table(spark, tables).repartition(5)),
        rows,
    )


@pytest.mark.parametrize("n_points", [3, 8, 40])
def test_clustering_handles_few_nearby_points(spark, n_points):
    archive = [
        make_incident(
            n, at(0), estado=CONFLICT, latitud=-17.1 - (n % n_points) ** 2 / 1e5
        )
        for n in range(80)
    ]
    assert (
        assert_valid_clusters(
            regions.cluster_conflicts(
                create_df(spark, "incident_archive", archive)
            ).collect()
        )
        <= 0.25
    )


def test_forecasts_are_comparable_to_naive_baselines_without_lookahead(spark, sample):
    forecasts_df = estimates.forecast_daily_active(spark, sample)
    daily = sorted(query_rows(sample, DAILY_ACTIVE_COUNTS_SQL))
    for column, clase in enumerate(("conflicto", "no_conflicto"), 1):
        series = np.array([day[column] for day in daily])
        actual, predicted = np.array(
            [row[2:] for row in sorted(forecasts_df.collect()) if row.clase == clase]
        ).T
        assert actual.tolist() == series[-60:].tolist()
        mae = np.abs(predicted - actual).mean()
        assert mae <= np.abs(series[:-60].mean() - actual).mean()
        assert mae <= 1.5 * np.abs(series[-61:-1] - actual).mean()

    change_date = date(2024, 2, 1)
    perturbed_rows = [
        (day, *(count + 99 * (day >= change_date) for count in counts))
        for day, *counts in daily
    ]
    series = create_df(
        spark, "fecha date, conflicto bigint, no_conflicto bigint", perturbed_rows
    )
    recomputed_df = forecast.forecast_daily(series, TRAINING_CUTOFF.date(), change_date)
    assert_same_rows(
        recomputed_df.drop("n_actual"),
        forecasts_df.filter(col("fecha") <= change_date).drop("n_actual"),
    )


def test_injected_fault_is_detected_and_repair_reduces_daily_count_error(spark, sample):
    original_df = load_archive_table(spark, sample)
    first_day = date(2023, 10, 20)
    last_day = date(2023, 10, 30)
    in_fault = (
        col(SEEN).cast("date").between(first_day, last_day) & col(END).isNotNull()
    )
    corrupted_df = original_df.withColumn(
        END, when(in_fault, col(SEEN)).otherwise(col(END))
    )
    periods = sorted(
        row[:2] for row in repair.find_fault_periods(corrupted_df).collect()
    )
    assert periods == [(date(2023, 5, 8), date(2023, 5, 16)), (first_day, last_day)]

    estimated_df = repair.estimate_ends(corrupted_df)
    assert all(row.estimated_end > row.recorded_end for row in estimated_df.collect())

    def count_daily_active(archive_df) -> np.ndarray:
        daily_df = activity.daily_counts(archive_df, NOW).filter(
            col("fecha").between(first_day, last_day + timedelta(days=3))
        )
        return np.array(
            [row.conflicto + row.no_conflicto for row in sorted(daily_df.collect())]
        )

    true_counts = count_daily_active(original_df)
    repaired_error = np.abs(
        count_daily_active(repair.apply_estimates(corrupted_df, estimated_df))
        - true_counts
    ).sum()
    assert (
        repaired_error
        < 0.4 * np.abs(count_daily_active(corrupted_df) - true_counts).sum()
    )


def test_gazetteer_groups_spelling_variants_and_separates_distinct_places(spark):
    variants_by_place = [
        [("a - b", "km 231, tablero")] * 2
        + [
            ("a - b", "Sector TABLERO km.0231"),
            ("b - a", "tablero\nkm 231"),
            ("a - b", "tabelro km 231"),
        ],
        [("a - b", "km 232, tablero")],
        [("c - d", "km 231, tablero")],
        [
            ("a - b", "farallón cerca de río b"),
            ("a - b", "rio b (farallón)"),
            ("a - b", 'paraje "río b", faralon'),
        ],
        [("a - b", "quebrada" * 8), ("a - b", "quebrada" * 7 + "qebrada")],
        [("a - b", "vado km 7")],
        [("a - b", "lado km 7")],
    ]
    unnamed = [("a - b", text) for text in (None, "", " N/A ", "s/d", "sector", "🚧")]
    descriptions = [
        pair for variants in [*variants_by_place, unnamed] for pair in variants
    ]
    archive = [
        make_incident(
            n, at(0), seccion=section, sector=text, latitud=[-17.0, -18.0, 0.0][n % 3]
        )
        for n, (section, text) in enumerate(descriptions)
    ]
    entries = places.build_gazetteer(
        create_df(spark, "incident_archive", archive)
    ).collect()

    actual = defaultdict(Counter)
    for entry in entries:
        actual[entry.place_id][entry.seccion, entry.sector] = entry.n_incidents
    assert [spellings for _, spellings in sorted(actual.items())] == [
        Counter(variants) for variants in variants_by_place
    ]
    assert {entry[4:] for entry in entries if entry.place_id == 0} == {
        ("km 231, tablero", 4, 5, -17.5, -65.5)
    }
