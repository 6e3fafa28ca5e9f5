"""Test every named query against its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from roadledger.queries.catalog import Query, discover_queries
from tests import awkward
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()


def assert_valid_plan(df: DataFrame) -> DataFrame:
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", get_physical_plan(df)
    )
    return df


def check(spark, query: Query, tables: str) -> None:
    result_df = assert_valid_plan(query.run(spark, tables))
    if query.sql:
        assert_matches_sql(result_df, tables, query.sql)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_tables, tmp_path_factory):
    """Run the selected checks concurrently, since each is dominated by single-threaded query planning."""
    table_dirs = {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward_tables,
        "empty": awkward.write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in awkward.TABLES}
        ),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        # Plans upstream of a checkpoint or write don't appear in the final plan, so validate them as they run.
        original_checkpoint = DataFrame.checkpoint
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: original_checkpoint(assert_valid_plan(df)),
        )
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: DataFrameWriter(assert_valid_plan(df))),
        )
        yield {
            (case["name"], case["tables"]): pool.submit(
                check, spark, QUERIES[case["name"]], table_dirs[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(outcomes, name, tables):
    outcomes[name, tables].result()
