"""Test vectorized word tokenization and hashing, and the count-min sketch."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanescope.llm.count_min import LEVELS_PER_DOUBLING, merged_levels
from lanescope.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    iter_chunks,
    hash_ngrams,
)
from tests.llm.made_up import split_words

TEXTS = st.lists(st.text("aAb \n\t\v\0é😀.-9", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_do_not_collide(texts):
    tokenized = TokenizedTexts(pa.array(texts), lower=True)
    expected = [word for text in texts for word in split_words(text, lower=True)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))

    alphanumeric = [
        word
        for text in texts
        for word in split_words(text, pattern="[0-9A-Za-z\x80-\U0010ffff]+")
    ]
    assert (
        TokenizedTexts(pa.array(texts), NOT_ALPHANUMERIC).strings().to_pylist()
        == alphanumeric
    )


def test_ngram_hash_depends_on_word_order_and_seed():
    hashes = TokenizedTexts(pa.array(["a b a b"])).hashes()
    first, second, third = hash_ngrams(hashes, 2)
    assert first == third != second and hash_ngrams(hashes, 2, seed=1)[0] != first


def test_chunks_preserve_rows_and_stay_near_target_size():
    batch = pa.record_batch(
        {"text": ["", "x" * 100, "ab", "", "cd", "efgh", "ijkl", "m"]}
    )
    chunk_texts = [chunk["text"].to_pylist() for chunk in iter_chunks([batch], size=5)]
    assert sum(chunk_texts, []) == batch["text"].to_pylist()
    assert all(len("".join(texts[:-1])) < 5 for texts in chunk_texts)


def test_sketch_never_underestimates_and_has_few_false_positives():
    unique_keys = (
        np.random.default_rng(0).choice(2**32, 50_000, replace=False).astype(np.uint32)
    )
    levels = merged_levels(
        np.append(unique_keys, unique_keys[:1000]), np.ones(51_000, dtype=np.float32)
    )
    assert (
        levels[:1000].min() >= LEVELS_PER_DOUBLING
        and (levels[:1000] == levels[-1000:]).all()
    )
    assert (levels[1000:50_000] > 0).mean() < 0.02


def test_large_counts_do_not_overflow():
    levels = merged_levels(
        np.zeros(2, dtype=np.uint32), np.full(2, 2**31, dtype=np.float32)
    )
    assert levels.tolist() == [32 * LEVELS_PER_DOUBLING] * 2
