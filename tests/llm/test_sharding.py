"""Test the Feistel permutation and the shard assignment built on it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lanescope.llm.queries import shard_assignments
from lanescope.llm.sharding import assign_shards, permute, write_shards
from tests.llm.made_up import assert_same_multiset, documents, make_edge_case_documents


def collect_permutation(spark, count, seed=0, numbers=None):
    return [
        position
        for (position,) in spark.range(numbers or count)
        .select(permute(col("id"), count, seed))
        .collect()
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 6, 16, 17, 1000, 4097])
def test_permutation_is_bijective(spark, count):
    assert sorted(collect_permutation(spark, count)) == list(range(count))


def test_permutation_is_shuffled_and_depends_on_seed(spark):
    first = collect_permutation(spark, 5000)
    second = collect_permutation(spark, 5000, seed=1)
    assert (
        np.abs(
            np.corrcoef([range(4999), first[:-1], first[1:], second[:-1]]) - np.eye(4)
        ).max()
        < 0.06
    )


def test_positions_beyond_32_bits_are_distinct_and_in_range(spark):
    positions = collect_permutation(spark, 10**12, numbers=2000)
    assert (
        len(set(positions)) == 2000
        and 0 <= min(positions)
        and 9 * 10**11 < max(positions) < 10**12
    )


def test_shard_assignment_is_unique_and_independent_of_partitioning(
    spark, many_partitions
):
    rows = (
        make_edge_case_documents()
        + [(n, "text") for n in range(100)]
        + [(7, "one hot row")] * 60
    )
    docs_df = documents(spark, rows)
    assigned_df = assign_shards(docs_df, 7)
    assert assigned_df.columns == [
        *docs_df.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    assert_same_multiset(assigned_df.select("doc_id", "text"), rows)
    assert_same_multiset(
        assigned_df.select("slot", "shard"),
        [divmod(position, 7) for position in range(len(rows))],
    )
    columns = ["doc_id", "text", "shard", "slot"]
    reassigned_df = assign_shards(documents(spark, reversed(rows), partitions=5), 7)
    assert_same_multiset(
        reassigned_df.select(*columns), assigned_df.select(*columns).collect()
    )
    assert assign_shards(documents(spark, []), 7).collect() == []


def test_written_shards_are_sorted_by_slot(
    spark, sample_dir, tmp_path, many_partitions
):
    assigned_df = shard_assignments(spark, sample_dir)
    write_shards(assigned_df, str(tmp_path / "shards"))
    shard_sizes = Counter(row.shard for row in assigned_df.collect())
    assert shard_sizes == dict.fromkeys(range(40), 25)
    for shard in shard_sizes:
        part_files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ] == list(range(25))
