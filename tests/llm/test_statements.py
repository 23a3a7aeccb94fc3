"""Test the corpus jobs that can be expressed in SQL against their spec queries in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from lanescope import specs
from lanescope.llm import queries
from lanescope.sources.tables import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "benchmark_contamination", "deduplicated_passages"],
)
def test_job_matches_spec_query(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(table_path(sample_dir, table)))
        expected = connection.sql(specs.build_query(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
