"""Main text extraction from web pages using a graphical model over their element trees.

The model is trained once on a bounded sample of labelled pages. Extraction needs no shuffle: each task parses its pages
into trees, runs batched message passing over them, and keeps the text blocks that are likely to be content.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from lanescope.llm import tree_model
from lanescope.llm.corpus import sanitize_text, repartition_small_input
from lanescope.llm.page_features import observe
from lanescope.llm.page_tree import parse_pages
from lanescope.llm.words import iter_chunks

BLOCK_SEPARATOR = "\n\n"

_PAGES_PER_STEP = 40
_EPOCHS, _LEAST_STEPS = 24, 150
_HTML_BYTES_PER_FOREST = 1 << 20


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 1000, max_page_bytes: int = 256 << 10
) -> np.ndarray:
    """Train the model on ``html`` and its expected ``text`` (blocks joined by blank lines) and return the weights.

    Samples the ``max_pages`` pages with the lowest hash among those where neither column is null or longer than
    ``max_page_bytes``. Raises ``ValueError`` if no page qualifies.
    """
    valid_df = labelled_df.filter(
        (octet_length("html") <= max_page_bytes)
        & (octet_length("text") <= max_page_bytes)
    )
    sample = (
        valid_df.select("html", "text")
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
        .collect()
    )
    if not sample:
        raise ValueError("There is no labelled page to train on.")
    batches = [
        _build_labelled_batch(sample[i : i + _PAGES_PER_STEP])
        for i in range(0, len(sample), _PAGES_PER_STEP)
    ]
    return tree_model.fit(batches, steps=max(_LEAST_STEPS, _EPOCHS * len(batches)))


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, min_probability: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by blank lines in
    document order. Malformed markup is parsed leniently. A null or empty page, or one without content, yields an empty
    string. Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html", _HTML_BYTES_PER_FOREST):
            texts = extract_batch_texts(
                chunk["html"].to_pylist(), weights, min_probability
            )
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = repartition_small_input(pages).select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return input_df.toDF("page_id", "url", "html").mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_batch_texts(
    pages: list[str], weights: np.ndarray, min_probability: float = 0.5
) -> list[str]:
    """Extract the main text of each page in a batch."""
    trees = parse_pages(pages)
    featurized = observe(trees)
    content_nodes = np.flatnonzero(
        tree_model.predict_content_probabilities(weights, featurized) >= min_probability
    )
    blocks_by_page: list[list[str]] = [[] for _ in pages]
    for node, page_idx in zip(
        content_nodes.tolist(), featurized.forest.tree_of[content_nodes].tolist()
    ):
        if trees.texts[node]:
            blocks_by_page[page_idx].append(trees.texts[node])
    return [BLOCK_SEPARATOR.join(blocks) for blocks in blocks_by_page]


def _build_labelled_batch(
    pages: list[tuple[str, str]],
) -> tuple[tree_model.FeaturizedForest, np.ndarray]:
    """Featurize pages and label blocks by sequence alignment with the expected text, as a menu may repeat the headline."""
    trees = parse_pages([html for html, _ in pages])
    featurized = observe(trees)
    is_block = np.array([bool(text) for text in trees.texts])
    is_content = np.zeros(len(is_block), dtype=bool)
    for page_idx, (_, expected) in enumerate(pages):
        nodes = np.flatnonzero(is_block & (featurized.forest.tree_of == page_idx))
        blocks = [trees.texts[node] for node in nodes]
        for start, _, size in SequenceMatcher(
            None, blocks, expected.split(BLOCK_SEPARATOR), False
        ).get_matching_blocks():
            is_content[nodes[start : start + size]] = True
    return featurized, featurized.forest.states_around(is_content)
