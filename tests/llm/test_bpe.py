"""Tests for BPE and token counts, using the tokenizers library as the reference."""

import hashlib
import json
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanescope.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from lanescope.llm.queries import read_corpus_table, token_round_trips
from lanescope.llm.token_counts import (
    count_tokens,
    build_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, make_df

REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
)

TEXT_FRAGMENTS = [
    *"'''stmdrevlS  \n\t19.!é中😀\0\x1c\x85\u00a0\u3000²",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "the",
    "ll",
    "re",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_encode_matches_reference_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_unicode_character_classes_match_reference(codec):
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x34000))]
    texts = [
        "".join(f"{character}'s" for character in characters[i : i + 500])
        for i in range(0, len(characters), 500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_merges_match_reference_around_scan_length_limit(codec):
    rng = random.Random(0)
    alphabets = ("a", "ab", "thein", "=-", "é")
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(55, 75)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(94, 260) | st.integers(50_000, 50_300), max_size=12))
def test_decode_matches_reference(codec, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


def test_edge_case_documents_round_trip(spark, codec):
    rows = make_edge_case_documents()
    encoded = encode_documents(documents(spark, rows), codec)
    assert_same_multiset(
        encoded,
        [(doc_id, len(ids := reference_token_ids(text)), ids) for doc_id, text in rows],
    )
    assert_same_multiset(
        decode_documents(encoded, codec),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    invalid_ids_df = make_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, -1, 64, 99_999])]
    )
    assert_same_multiset(decode_documents(invalid_ids_df, codec), [(1, ""), (2, "a")])
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row.doc_id, reference_token_ids(row.text), row.text)
        for row in read_corpus_table(spark, sample_dir).collect()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_multiset(token_round_trips(spark, sample_dir), expected)


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(REFERENCE_TOKENIZER.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(str(tmp_path / "tokenizer.json"))


def test_histogram_truncation_totals_and_quantiles_match_reference(
    spark, codec, many_partitions
):
    rows = make_edge_case_documents() + [(n, prose(n % 30, n % 30)) for n in range(82)]
    lengths = sorted(len(reference_token_ids(text)) for _, text in rows)
    histogram = build_length_histogram(count_tokens(documents(spark, rows), codec))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    expected = []
    for length, count in Counter(lengths).items():
        tail_lengths = [other for other in lengths if other >= length]
        quantile = (len(lengths) - len(tail_lengths) + count) / len(lengths)
        expected.append(
            (
                length,
                count,
                len(tail_lengths),
                sum(tail_lengths),
                quantile,
                count_retained_tokens(length),
                len(rows),
                sum(lengths),
            )
        )
    assert_same_rows(histogram, expected)

    limits = [*range(70), 2048, 10**12]
    expected_totals = [
        (limit, sum(length > limit for length in lengths), count_retained_tokens(limit))
        for limit in limits
    ]
    assert_same_rows(compute_truncation_totals(histogram, limits), expected_totals)
    quantiles = [
        (percent / 100, lengths[max(percent - 1, 0)]) for percent in range(101)
    ]
    assert len(lengths) == 100
    assert_same_rows(
        compute_length_quantiles(
            histogram, [probability for probability, _ in quantiles]
        ),
        quantiles,
    )


def test_empty_input_returns_empty_histogram(spark, codec):
    histogram = build_length_histogram(count_tokens(documents(spark, []), codec))
    assert (
        histogram.collect() == compute_truncation_totals(histogram, [8]).collect() == []
    )
    assert compute_length_quantiles(histogram, [0.5]).collect() == []
