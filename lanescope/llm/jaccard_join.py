"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper-level bitmaps would be saturated. Spark
therefore first splits the corpus into candidate buckets, and a tree is built per bucket:

1. Shingles are ordered by ascending frequency using a count-min sketch. Two similar sets must share one of their first
   few shingles in that order (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
2. Exact duplicates collapse into one node. The smallest node id with a given prefix shingle is that shingle's anchor,
   and each node is assigned to the buckets of its anchors. Similar sets therefore share a bucket, and near-duplicates
   share only a few.
3. A large bucket is split into tiles of bounded size, and each pair of tiles is a task. Two sets are compared only
   under their smallest common anchor, so each edge is found once. Tasks return counts and a spanning forest, not pairs.
4. Deduplication needs no edge counts. The sets similar to the anchor of a large bucket (its core) are already connected
   through the anchor, so core tiles are not paired with each other. A large near-duplicate cluster takes linear time.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests. Nothing else is approximate.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lanescope.llm import count_min, ragged
from lanescope.llm.blocks import TextBlocks
from lanescope.llm.corpus import (
    DOCUMENT_KEY,
    keep_documents,
    text_hash,
    select_texts,
    exclude_documents,
)
from lanescope.llm.signature_tree import SignatureTree
from lanescope.llm.words import TokenizedTexts, hash_ngrams
from lanescope.operators.components import connected_components
from lanescope.operators.materialize import (
    KeySet,
    broadcast_if_small,
    materialize_and_count,
    materialize_as_parquet,
)

# A bucket of n sets is split into tiles of about TILE_FACTOR * sqrt(n) sets. More tiles increase parallelism, but each
# one replicates the sets once more. The number of shingles per tile is also capped to bound memory usage.
TILE_FACTOR = 8
SHINGLES_PER_TILE = 500_000

_SETS_SCHEMA = "doc_id long, text_hash long, size long, digest binary, prefix array<long>, tokens array<long>"
_TILE_COLUMNS = ("anchor", "tile", "first_partner", "last_partner")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or all its words as one shingle if it has fewer. Two documents are linked if the Jaccard
    similarity of their sets is at least ``min_percent`` percent. ``n_links`` counts the other rows linked to this one,
    and ``component_id`` is the smallest id in the row's connected component, including its own.

    Null or blank text has an empty set and no links. Duplicate rows are linked like any identical texts, but sharing an
    id does not create a link. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    groups = _SimilarityJoin(docs, shingle_words, min_percent).groups()
    return groups.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the :func:`near_duplicate_groups` links between distinct sets, as ``doc_id`` and a greater ``other_id``.

    Each set is represented by its smallest document id. Output size is quadratic in the near-duplicate cluster size.
    """
    pairs = _SimilarityJoin(
        docs, shingle_words, min_percent, merge_variants=False
    ).compare(_pairs, "a long, b long")
    sorted_ids = array_sort(array("a", "b"))
    return pairs.select(sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` cluster, preserving all columns.

    Ties are broken by the smallest text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = _SimilarityJoin(
        docs, shingle_words, min_percent, every_link=False
    ).groups()
    keys = groups.groupBy(*DOCUMENT_KEY).agg(
        F.max("is_first").alias("is_first"), count("*").alias("rows")
    )
    duplicate_keys = materialize_as_parquet(
        keys.filter(~col("is_first") | (col("rows") > 1))
    )
    duplicates = keep_documents(docs, duplicate_keys.filter("is_first"))
    deduplicated = duplicates.select(
        struct("*").alias("row"), "doc_id", text_hash()
    ).dropDuplicates(DOCUMENT_KEY)
    return exclude_documents(docs, duplicate_keys).union(deduplicated.select("row.*"))


class _SimilarityJoin:
    """Self-join state: ``sets`` has one row per document, and ``nodes`` one per distinct set that may have an edge.

    With ``merge_variants``, similar sets of equal size are treated as duplicates if they differ only in shingles found
    in no other document, such as templated pages that differ by a date. They are linked to each other and to the same
    other sets. Without ``every_link``, edges within a core are skipped, which affects ``n_links`` but not components.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        percent: int,
        merge_variants: bool = True,
        every_link: bool = True,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is between 1 and 100 percent."
            )
        self._percent = percent
        self._every_link = every_link
        blocks = TextBlocks(select_texts(docs).select("*", text_hash()))
        estimates = count_min.sketch(
            blocks, lambda rows: _build_shingle_sets(rows["text"], shingle_words)[1]
        )
        summarize = partial(
            _summarize_sets, shingle_words, percent, merge_variants, blocks.shards
        )
        sets = blocks.map(summarize, _SETS_SCHEMA, estimates)
        self.sets = materialize_as_parquet(
            sets.withColumn("row", monotonically_increasing_id())
        )
        self.nodes = materialize_as_parquet(
            self.sets.filter(col("digest").isNotNull())
            .groupBy("digest", "size")
            .agg(
                F.min("row").alias("node"),
                F.min(struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)).alias(
                    "first"
                ),
                count("*").alias("copies"),
                first("prefix", ignorenulls=True).alias("prefix"),
            )
        )

    def compare(
        self, func: Callable[[pa.Table, int], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each individual tile and each pair of tiles within a bucket."""
        percent = self._percent
        with_partner = self._tiles().withColumn(
            "partner", explode(sequence("first_partner", "last_partner"))
        )
        tasks = with_partner.withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        return tasks.groupBy("anchor", "low", "high").applyInArrow(
            lambda tiles: func(tiles, percent), schema
        )

    def groups(self) -> DataFrame:
        """Return each row's key, ``size``, ``component_id``, ``n_links`` and whether it ``is_first`` in its component."""
        forest = materialize_as_parquet(
            self.compare(_build_spanning_forest, "node long, root long, links long")
        )
        link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(forest.select("node", "root")).join(
            link_counts, "node"
        )
        nodes = self.nodes.join(components, "node", "left").select(
            "digest",
            "first",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        nodes = materialize_as_parquet(nodes)
        representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
        candidates = self.sets.join(
            nodes.drop("first").join(representatives, "component"), "digest"
        )
        singletons = self.sets.filter(col("digest").isNull())
        is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
            col("text_hash") == col("first.text_hash")
        )
        return (
            candidates.select(
                *DOCUMENT_KEY, "size", "first.doc_id", "n_links", is_first
            )
            .toDF(*DOCUMENT_KEY, "size", "component_id", "n_links", "is_first")
            .union(
                singletons.select(
                    *DOCUMENT_KEY,
                    "size",
                    col("doc_id").alias("component_id"),
                    lit(0),
                    lit(True),
                )
            )
        )

    def _tiles(self) -> DataFrame:
        """Return one row per ``anchor`` and ``tile``, with its ``members`` and the range of tiles to compare it with."""
        postings = self.nodes.select("node", "size", explode("prefix").alias("key"))
        anchors = postings.groupBy("key").agg(
            F.min("node").alias("anchor"), count("*").alias("nodes")
        )
        shared_postings = postings.join(anchors.filter(col("nodes") > 1), "key")
        bucket_nodes = materialize_as_parquet(
            shared_postings.select("anchor", "node", "size").distinct()
        )
        bucket_nodes = bucket_nodes.withColumn("in_core", lit(False))
        assignments = _assign_tiles(
            bucket_nodes if self._every_link else self._mark_cores(bucket_nodes)
        )

        tiles_by_node = assignments.groupBy("node").agg(
            collect_list(struct(*_TILE_COLUMNS))
        )
        members = (
            tiles_by_node.toDF("node", "places")
            .join(self.nodes.select("node", "size", "copies", "first.doc_id"), "node")
            .join(self.sets.select(col("row").alias("node"), "tokens"), "node")
            .select("*", col("places.anchor").alias("anchors"), inline("places"))
        )
        member = struct("node", "doc_id", "size", "copies", "anchors", "tokens")
        return members.groupBy(*_TILE_COLUMNS).agg(
            collect_list(member).alias("members")
        )

    def _mark_cores(self, bucket_nodes: DataFrame) -> DataFrame:
        """Set ``in_core`` in multi-tile buckets. The anchor is excluded so that the trees still find its edges."""
        tile_counts = bucket_nodes.groupBy("anchor").agg(
            _tile_count(lit(True)).alias("tiles")
        )
        large_buckets, large_count = materialize_and_count(
            tile_counts.filter(col("tiles") > 1)
        )
        if not large_count:
            return bucket_nodes
        hot_keys = KeySet(large_buckets, ["anchor"])
        anchors = self.sets.select("row", "size", "tokens").toDF(
            "anchor", "anchor_size", "anchor_tokens"
        )
        with_anchor = (
            self.sets.select(col("row").alias("node"), "tokens")
            .join(broadcast_if_small(hot_keys.keep(bucket_nodes)), "node")
            .join(materialize_as_parquet(hot_keys.keep(anchors)), "anchor")
        )
        overlap = size(array_intersect("tokens", "anchor_tokens")).cast("long")
        is_similar = 100 * overlap >= self._percent * (
            col("size") + col("anchor_size") - overlap
        )
        flagged = with_anchor.withColumn(
            "in_core", is_similar & (col("node") != col("anchor"))
        )
        return hot_keys.exclude(bucket_nodes).unionByName(
            materialize_as_parquet(flagged.select(*bucket_nodes.columns))
        )


def _tile_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of tiles needed by a bucket's sets that match ``condition``."""
    n_sets = count_if(condition)
    n_shingles = F.sum(when(condition, col("size")))
    target_tiles = greatest(sqrt(n_sets) / TILE_FACTOR, n_shingles / SHINGLES_PER_TILE)
    return least(ceil(target_tiles), n_sets)


def _assign_tiles(bucket_nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` to a tile in each of its buckets. Core tiles have negative ids."""
    in_core = col("in_core")
    node_hash = xxhash64("node")
    tile_counts = bucket_nodes.groupBy("anchor").agg(
        _tile_count(in_core).alias("core"), _tile_count(~in_core).alias("others")
    )
    return bucket_nodes.join(tile_counts, "anchor").select(
        "node",
        "anchor",
        when(in_core, -1 - pmod(node_hash, col("core")))
        .otherwise(pmod(node_hash, col("others")))
        .alias("tile"),
        when(in_core, 0).otherwise(-col("core")).alias("first_partner"),
        (col("others") - 1).alias("last_partner"),
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, sorted by index and then hash."""
    words = TokenizedTexts(texts, lower=True)
    word_hashes = words.hashes()
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    doc_indices = ragged.lengths_to_parent_indices(counts)
    offsets = ragged.lengths_to_offsets(counts)

    shingles = np.empty(len(doc_indices), dtype=np.uint64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        selected = np.flatnonzero(lengths == length)
        ngrams = hash_ngrams(
            word_hashes[
                ragged.concat_ranges(words.offsets[selected], words.counts[selected])
            ],
            length,
        )
        starts = ragged.concat_ranges(
            ragged.lengths_to_offsets(words.counts[selected])[:-1], counts[selected]
        )
        shingles[ragged.concat_ranges(offsets[selected], counts[selected])] = ngrams[
            starts
        ]
    for doc_slice in ragged.iter_runs(doc_indices):
        shingles[doc_slice].sort()
    is_distinct = ragged.mark_run_starts(doc_indices, shingles)
    return doc_indices[is_distinct], shingles[is_distinct]


def _summarize_sets(
    shingle_words: int,
    percent: int,
    merge_variants: bool,
    shards: int,
    rows: pa.RecordBatch,
    estimates: np.ndarray,
) -> dict:
    """Compute each document's set size, plus a digest if it shares enough shingles to have an edge.

    The prefix and shared tokens are stored only for the first document per digest in a block, to keep duplicates small.
    """
    doc_indices, shingles = _build_shingle_sets(rows["text"], shingle_words)
    freq_levels = count_min.levels(shingles, shards, estimates)
    sizes = np.bincount(doc_indices, minlength=len(rows))
    offsets = ragged.lengths_to_offsets(sizes)
    min_overlap = -(-percent * sizes // 100)
    n_shared = np.bincount(doc_indices[freq_levels > 0], minlength=len(rows))
    prefix_lengths = n_shared - min_overlap + 1
    is_mergeable = merge_variants & (100 * n_shared >= percent * (2 * sizes - n_shared))

    digests, prefixes, tokens = ([None] * len(rows) for _ in range(3))
    seen_digests = set()
    for row in np.flatnonzero((sizes > 0) & (prefix_lengths > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        is_shared = freq_levels[doc_slice] > 0
        digest_input = (
            shingles[doc_slice][is_shared] if is_mergeable[row] else shingles[doc_slice]
        )
        digests[row] = blake2b(
            digest_input, digest_size=16, salt=sizes[row].tobytes()
        ).digest()
        if digests[row] in seen_digests:
            continue
        seen_digests.add(digests[row])
        tokens[row] = shingles[doc_slice][is_shared].view(np.int64)
        rarest = tokens[row][
            np.argsort(freq_levels[doc_slice][is_shared], kind="stable")[
                : prefix_lengths[row]
            ]
        ]
        # The join key includes the smaller set's power-of-two size class, so a text is not bucketed with its excerpts.
        size_classes = range(
            int(min_overlap[row]).bit_length(), int(sizes[row]).bit_length() + 1
        )
        prefixes[row] = np.concatenate(
            [rarest ^ size_class for size_class in size_classes]
        )
    return {
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "tokens": pa.array(tokens, pa.list_(pa.int64())),
    }


def _find_edges(
    tiles: pa.Table, percent: int
) -> tuple[pa.StructArray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the members of a tile or tile pair, and the edges between them that no other task finds."""

    def flatten_with_indices(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
        return (
            ragged.lengths_to_parent_indices(pc.list_value_length(lists).to_numpy()),
            lists.flatten(),
        )

    tile_indices, members = flatten_with_indices(tiles["members"].combine_chunks())
    token_rows, tokens = flatten_with_indices(members.field("tokens"))
    anchor_rows, anchors = flatten_with_indices(members.field("anchors"))

    # Exclude pairs handled elsewhere: sets sharing a smaller anchor, and same-tile sets when comparing two tiles.
    is_smaller = anchors.to_numpy() < tiles["anchor"][0].as_py()
    exclusion_rows = anchor_rows[is_smaller]
    exclusion_keys = anchors.to_numpy()[is_smaller]
    if tiles["low"][0] != tiles["high"][0]:
        exclusion_rows = np.append(exclusion_rows, np.arange(len(members)))
        exclusion_keys = np.append(exclusion_keys, -1 - tile_indices)
    tree = SignatureTree(
        members.field("size").to_numpy(),
        (token_rows, tokens.to_numpy()),
        (exclusion_rows, exclusion_keys),
    )
    return members, tree.similar_pairs(percent)


def _pairs(tiles: pa.Table, percent: int) -> pa.Table:
    members, edges = _find_edges(tiles, percent)
    left, right = np.concatenate([np.empty((2, 0), dtype=np.int64), *edges], axis=1)
    return pa.table(
        {
            "a": members.field("doc_id").take(left),
            "b": members.field("doc_id").take(right),
        }
    )


def _build_spanning_forest(tiles: pa.Table, percent: int) -> pa.Table:
    """Run union-find on this task's edges and return each linked node with its local root and count of linked rows."""
    members, edges = _find_edges(tiles, percent)
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), dtype=np.int64)
    for left, right in edges:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
