"""Set similarity join that uses an equi-join on signatures to avoid an all-pairs comparison."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lanescope.functions.arrays import array_pairs
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.operators.ordering import add_group_running_totals

DUPLICATES_PER_SLICE = 100
# Signatures shared by more sets than this are refined. Any that still span multiple tiles are split across tasks.
HOT_SIGNATURE_THRESHOLD = 16
SETS_PER_TILE = 2000

_BITMAP_WORDS = 4
_MAX_BITMAP_SLICES = 8


def similar_sets(
    elements_df: DataFrame, set_id_col: str, min_percent: int
) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` with a Jaccard ``similarity`` of at least ``min_percent`` percent.

    ``elements_df`` must contain distinct rows, each with a set ID and the columns of one element. The ``shared``
    output column is the intersection size.

    Identical sets are deduplicated by fingerprint, so duplicates add no comparisons. Each group of identical sets is
    identified by ``kind``, its smallest set ID. Two groups are compared only if they share a signature, which every
    similar pair is guaranteed to do.
    """
    if not 50 < min_percent <= 100:
        raise ValueError(
            "The signatures find all pairs only for a similarity above 50 percent."
        )
    element_cols = [name for name in elements_df.columns if name != set_id_col]
    elements_df = materialize(
        elements_df.select(col(set_id_col).alias("set"), *element_cols)
    )
    fingerprint = struct(
        *[bit_xor(xxhash64(lit(seed), *element_cols)) for seed in range(2)]
    )
    sets_df = elements_df.groupBy("set").agg(
        count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    groups_df = materialize(
        sets_df.groupBy("size", "fingerprint").agg(
            F.min("set").alias("kind"), count("*").alias("copies")
        )
    )

    representatives_df = elements_df.withColumnRenamed("set", "kind").join(
        groups_df, "kind", "left_semi"
    )
    left_df, right_df = (
        elements_df.withColumnRenamed("set", name) for name in ("kind_a", "kind_b")
    )
    union_size = col("sizes") - col("shared")
    similar_df = (
        _find_candidate_pairs(
            representatives_df.select("kind", xxhash64(*element_cols).alias("token")),
            min_percent,
        )
        .join(left_df, "kind_a")
        .join(right_df, ["kind_b", *element_cols], "left_semi")
        .groupBy("kind_a", "kind_b", "sizes")
        .agg(count("*").alias("shared"))
        .filter(col("shared") * 100 >= union_size * min_percent)
        .select(
            "kind_a",
            "kind_b",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )
    identical_df = (
        groups_df.filter(col("copies") > 1)
        .select("kind", "kind", "size", lit(1.0))
        .toDF(*similar_df.columns)
    )
    return _expand_to_set_pairs(
        similar_df.unionByName(identical_df), sets_df, groups_df
    )


def _find_candidate_pairs(tokens_df: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs of distinct sets that share a signature and pass the size and bitmap filters.

    Each token flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(shiftright("token", 32), lit(64)).cast("int"),
    )
    word_index = pmod(shiftright("token", 40), lit(_BITMAP_WORDS))
    bitmap = array(
        *[
            bit_xor(when(word_index == i, bit_mask).otherwise(0))
            for i in range(_BITMAP_WORDS)
        ]
    )
    signatures_df = materialize(
        _build_signatures(tokens_df, min_percent).join(
            tokens_df.groupBy("kind").agg(bitmap.alias("bitmap")), "kind"
        )
    )

    combined_size = col("size_a") + col("size_b")
    size_filter = (
        least("size_a", "size_b") * 100 >= greatest("size_a", "size_b") * min_percent
    )
    hamming_distance = sum(
        bit_count(col("bits_a")[i].bitwiseXOR(col("bits_b")[i]))
        for i in range(_BITMAP_WORDS)
    )
    bitmap_filter = hamming_distance * (100 + min_percent) <= combined_size * (
        100 - min_percent
    )
    return (
        _tiled_self_join(_refine_hot_signatures(signatures_df, min_percent))
        .filter((col("kind_a") < col("kind_b")) & size_filter & bitmap_filter)
        .select("kind_a", "kind_b", combined_size.alias("sizes"))
        .distinct()
    )


def _add_hot_signature_counts(signatures_df: DataFrame, threshold: int) -> DataFrame:
    """Add ``crowd``, the number of sets sharing the signature, or null if it does not exceed ``threshold``."""
    hot_counts_df = (
        signatures_df.groupBy("signature")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > threshold)
    )
    return signatures_df.join(broadcast_if_small(hot_counts_df), "signature", "left")


def _refine_hot_signatures(signatures_df: DataFrame, min_percent: int) -> DataFrame:
    """Replace each hot signature with one signature per bitmap slice to reduce join skew.

    There is one more slice than the number of tokens a similar pair can differ by, so the pair matches on at least
    one slice. That difference is bounded because the smaller set has fewer than eight tokens per bin.
    """
    num_slices = (
        call_function(
            "div", (8 * col("bins") - 1) * (100 - min_percent), lit(min_percent)
        ).cast("int")
        + 1
    )
    slice_width = (64 / num_slices).cast("int")
    folded_bitmap = reduce(
        lambda acc, word: acc.bitwiseXOR(word),
        [col("bitmap")[i] for i in range(_BITMAP_WORDS)],
    )

    def hash_with_slice(slice_index: Column) -> Column:
        slice_bits = call_function(
            "shiftleft",
            call_function("shiftright", folded_bitmap, slice_index * slice_width),
            64 - slice_width,
        )
        return xxhash64("signature", slice_index, slice_bits)

    should_refine = col("crowd").isNotNull() & (num_slices <= _MAX_BITMAP_SLICES)
    slice_signatures = transform(sequence(lit(0), num_slices - 1), hash_with_slice)
    refined_signatures = when(should_refine, slice_signatures).otherwise(
        array("signature")
    )
    return _add_hot_signature_counts(signatures_df, HOT_SIGNATURE_THRESHOLD).select(
        "kind", "size", "bitmap", explode(refined_signatures).alias("signature")
    )


def _tiled_self_join(signatures_df: DataFrame) -> DataFrame:
    """Self-join on signature, salting hot signatures so that each pair of tiles has its own join key."""
    num_tiles = coalesce(ceil(col("crowd") / SETS_PER_TILE), lit(1))
    tiled_df = _add_hot_signature_counts(signatures_df, SETS_PER_TILE).select(
        "signature",
        pmod(F.hash("kind"), num_tiles),
        explode(sequence(lit(0), num_tiles - 1)),
        "kind",
        "size",
        "bitmap",
    )
    left_df = tiled_df.toDF(
        "signature", "tile_a", "tile_b", "kind_a", "size_a", "bits_a"
    )
    right_df = tiled_df.toDF(
        "signature", "tile_b", "tile_a", "kind_b", "size_b", "bits_b"
    )
    return left_df.join(right_df, ["signature", "tile_a", "tile_b"])


def _build_signatures(tokens_df: DataFrame, min_percent: int) -> DataFrame:
    """Build each set's signatures by hashing pairs of its rarest tokens, about one signature per two tokens.

    This is prefix filtering: if a similar set can lack at most m of a set's tokens, the two share n + 1 of the
    m + n + 1 rarest. With tokens hashed into n bins, two of those fall in the same bin, so only pairs within a bin are
    needed. A bin holds about two tokens. A set's most frequent tokens are excluded from its signatures, and unrelated
    sets seldom share two rare tokens.
    """
    frequencies_df = tokens_df.groupBy("token").count().filter(col("count") > 1)
    counted_df = tokens_df.join(
        broadcast_if_small(frequencies_df), "token", "left"
    ).withColumn("one", lit(1))
    ranked_df = add_group_running_totals(
        counted_df, ["kind"], ["count", "token"], "one"
    ).withColumnRenamed("group_total", "size")

    def get_bin_count(size: Column) -> Column:
        """Return the largest power of two not exceeding ``size / 4``, with a minimum of 1."""
        return F.pow(2, greatest(length(F.bin(size)) - 3, lit(0))).cast("long")

    # The smaller set of a pair determines the bin count, so also emit signatures for the smallest possible match.
    min_overlap = call_function("div", col("size") * min_percent + 99, lit(100))
    bins_df = (
        ranked_df.withColumn(
            "bins",
            explode(
                array_distinct(
                    array(get_bin_count(col("size")), get_bin_count(min_overlap))
                )
            ),
        )
        .filter(col("row_no") <= col("size") - min_overlap + col("bins") + 1)
        .groupBy("kind", "size", "bins", pmod("token", "bins"))
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    token_pairs_df = bins_df.withColumn("pair", explode(array_pairs("tokens")))
    return token_pairs_df.select(
        "kind", "size", "bins", xxhash64("bins", "pair").alias("signature")
    )


def _expand_to_set_pairs(
    group_pairs_df: DataFrame, sets_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Expand pairs of duplicate groups into pairs of sets, salting large groups to spread the join across tasks."""
    num_slices = ceil(col("copies") / DUPLICATES_PER_SLICE)
    members_df = sets_df.join(groups_df, ["size", "fingerprint"])
    salted_members_df = members_df.select(
        "kind", pmod(F.hash("set"), num_slices), "set"
    ).toDF("kind_b", "slice", "b")
    group_slices_df = groups_df.select(
        "kind", explode(sequence(lit(0), num_slices - 1))
    ).toDF("kind_b", "slice")
    return (
        group_pairs_df.join(group_slices_df, "kind_b")
        .join(members_df.select("kind", "set").toDF("kind_a", "a"), "kind_a")
        .repartition("kind_b", "slice")
        .join(salted_members_df, ["kind_b", "slice"])
        .filter((col("kind_a") != col("kind_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("set_a"),
            greatest("a", "b").alias("set_b"),
            "shared",
            "similarity",
        )
    )
