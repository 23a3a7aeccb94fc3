"""Test that each job with a SQL spec returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from lanescope import specs
from lanescope.catalog import get_all_jobs
from tests.result_columns import RESULT_SCHEMAS
from tests.support import assert_same_rows, make_df, run_spec_query

JOBS_WITH_SQL_SPEC = {
    name: job for name, job in get_all_jobs().items() if specs.has_statement(name)
}


def assert_declared_types(result_df, name):
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_SCHEMAS[name]).simpleString()
    )


def compare_with_statement(spark, data_dir, name):
    expected = run_spec_query(data_dir, name)
    assert expected.num_rows > 0
    result_df = JOBS_WITH_SQL_SPEC[name](spark, data_dir)
    assert_same_rows(result_df, expected)
    if name in RESULT_SCHEMAS:
        assert_declared_types(result_df, name)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently because a small job leaves most cores idle."""
    # Disable AQE coalescing so the edge-case rows stay spread across all partitions, as they would in a large table.
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (no_coalesce_spark, awkward_dir),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(
            compare_with_statement, *inputs[case["tables"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_sql_spec(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name", sorted(RESULT_SCHEMAS.keys() - JOBS_WITH_SQL_SPEC.keys())
)
def test_job_without_sql_spec_matches_declared_schema(spark, awkward_dir, name):
    assert_declared_types(get_all_jobs()[name](spark, awkward_dir), name)


@pytest.mark.parametrize(
    "expected",
    [[], [(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (1, None)], [(1, 0.5)] * 3],
)
def test_assert_same_rows_detects_mismatch(spark, expected):
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_df(spark, "key int, share double", [(1, 0.5)] * 2), expected
        )
