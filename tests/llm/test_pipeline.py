"""Test the corpus pipeline with injected bad records. All low-quality text and PII are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lanescope.operators.materialize import materialize_as_parquet
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df

QUESTION = prose(500, 20)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, data_dir):
    clean_rows = [(n, prose(n, 150)) for n in range(30)]
    dirty_rows = [
        (40, prose(40).upper().replace(" ", "!! ")),
        (41, prose(1, 150)),
        (42, prose(2, 150).replace("the", "a", 1)),
        (43, f"{prose(43)} {QUESTION.lower()} {prose(44)}"),
        (45, f"{prose(45)} Write to ann@example.com today."),
        (46, None),
        clean_rows[3],
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert_same_multiset(
        result_df.select("doc_id", "text"),
        [*clean_rows, (45, f"{prose(45)} Write to [EMAIL] today.")],
    )
    assert result_df.filter("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 8),
        ("near_duplicates", 13),
        ("decontamination", 18),
        ("pii", 18),
        ("bpe", 18),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    for rows, expected_count in ((make_edge_case_documents(), rows_left), ([], 0)):
        docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
        result_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        assert result_df.count() == expected_count
        assert name == "bpe" or result_df.dtypes == docs_df.dtypes


def test_redaction_updates_character_count(spark, data_dir):
    docs_df = make_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(1, "é ann@example.com", 17), (2, None, 5)],
    )
    assert_same_multiset(
        corpus_pipeline.redact(spark, docs_df, data_dir),
        [(1, "é [EMAIL]", 9), (2, None, 5)],
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, data_dir):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat('a', string(x'ff'), ' b@example.com!') AS text"
    )
    assert_same_multiset(
        corpus_pipeline.redact(spark, docs_df, data_dir), [(1, "a\ufffd [EMAIL]!")]
    )
    assert_same_multiset(
        corpus_pipeline.tokenize(spark, docs_df, data_dir).select("text"),
        [("a\ufffd b@example.com!",)],
    )
