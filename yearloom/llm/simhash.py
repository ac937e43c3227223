"""Near-duplicate detection using SimHash with deletion-variant signatures.

Fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1``
segments. Distinct fingerprints are therefore bucketed by the value of each segment, every value is
indexed by its single-bit wildcard variants, and an equi-join on the variants finds the buckets
whose members need a full comparison. The result has no false negatives or false positives.

Fingerprints are deduplicated first, so exact duplicates add no comparisons, and a variant matches
at most one other. Hot buckets are re-bucketed by segments of their remaining bits. A bucket that
is still too large is sorted and split into chunks of bounded size, and two chunks are compared
only if their constant bits allow a match. Each task emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    size,
    struct,
    to_json,
    xxhash64,
)

from yearloom.functions.columns import literal_array
from yearloom.llm.arrays import (
    chunk_slices,
    segment_ids,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from yearloom.llm.components import connected_components, reduce_to_star_forest
from yearloom.llm.corpus import (
    join_annotations,
    row_hash,
    row_key_columns,
    row_number_columns,
    make_text_udf,
)
from yearloom.llm.words import Words
from yearloom.operators.joins import salted_join, with_group_aggregate
from yearloom.operators.ranking import top_k_rows_per_group
from yearloom.sources.scratch import store

SEED = 42
MAX_BUCKET_SIZE = 1_024

_COMPARISONS_PER_BATCH = 1 << 20
_BUCKET_KEY = ["segment", "value"]


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the representative row of each cluster from :func:`near_duplicate_classes`.

    If several rows have the representative's id and text, only one of them is kept.
    """
    clusters = near_duplicate_classes(docs, shingle_words, max_distance)
    counts = clusters.groupBy(*row_key_columns(docs), "is_representative").count()
    duplicates = store(
        counts.filter("NOT is_representative OR count > 1"), "near-duplicates"
    )
    joined, annotation_col = join_annotations(docs, duplicates)
    unique_docs = joined.filter(isnull(annotation_col)).drop(annotation_col)
    duplicated_reps = duplicates.filter("is_representative")
    if duplicated_reps.isEmpty():
        return unique_docs
    joined, annotation_col = join_annotations(
        docs.select("doc_id", "text", struct("*").alias("row")), duplicated_reps
    )
    copies = joined.filter(isnotnull(annotation_col)).select(annotation_col, "row")
    deduplicated = top_k_rows_per_group(
        copies, [annotation_col], [xxhash64(to_json("row"))], 1
    )
    return unique_docs.union(deduplicated.select("row.*"))


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``is_representative`` and ``row_hash``.

    Rows share an edge if their fingerprints differ in at most ``max_distance`` bits, and clusters
    are the connected components. A cluster's representative has the smallest id, which becomes the
    ``component_id``; null ids sort last, and ties are broken by a hash of the text. Texts without
    words have fingerprint 0 and are clustered like any other. Other columns are ignored.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = docs.select(
        "doc_id", row_hash(), *row_number_columns(docs), fingerprint_col
    )
    rows = store(fingerprinted, "fingerprints").withColumn(
        "row", struct(isnull("doc_id").alias("is_unnamed"), *row_key_columns(docs))
    )
    distinct = store(
        rows.groupBy("fingerprint").agg(F.min("row").alias("row")), "fingerprints"
    )
    roots = connected_components(fingerprint_edges(distinct, max_distance))
    nodes = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = store(
        nodes.withColumn("root", coalesce("root", "fingerprint")), "fingerprints"
    )
    representatives = with_group_aggregate(
        nodes, ["root"], "fingerprint", "first", F.min("row")
    )
    representatives = representatives.select("fingerprint", "first")
    return salted_join(
        rows, representatives, ["fingerprint"], "doc_id, row_hash"
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == col("row")).alias("is_representative"),
        "row_hash",
        *row_number_columns(docs),
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces, with
    duplicates included. A shorter text is a single shingle; a text without words has fingerprint 0.
    """
    return make_text_udf(
        lambda: lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    spans = words.byte_spans(
        starts, np.minimum(starts + shingle_words, words.bounds[text_ids + 1])
    )
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, *(offsets.tolist() for offsets in spans)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_ids)
    )
    # Count set bits one byte at a time: multiply the histogram of byte values by their bit table.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bit_counts = [
        np.bincount(256 * text_ids + values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ bit_table
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view("<i8")
    )


def fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, list_length: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """
    pairs = candidate_buckets(fingerprints, max_distance, list_length)
    candidates = pairs.repartition(col("left")[0], col("right")[0])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_verify_candidates(batch, max_distance) for batch in batches)

    return candidates.mapInArrow(verify, "node long, other long")


def candidate_buckets(
    fingerprints: DataFrame, max_distance: int, list_length: int
) -> DataFrame:
    """Return ``left`` and ``right`` buckets covering every pair within ``max_distance``.

    The input fingerprints must be distinct.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    segments = _segment_masks(max_distance)
    n_segments = max_distance // 2 + 1
    members = fingerprints.selectExpr("fingerprint", "0 AS first", "0L AS shared")
    buckets = _bucket_by_segment(members, segments, n_segments, list_length)
    sizes = buckets.groupBy(*_BUCKET_KEY).agg(F.sum(size("list")).alias("crowd"))
    hot_keys = store(sizes.filter(col("crowd") > list_length), "crowded-values")
    if not hot_keys.isEmpty():
        hot_members = _hot_bucket_members(buckets, hot_keys, segments, n_segments)
        small_buckets = salted_join(
            buckets, hot_keys, _BUCKET_KEY, "list[0]", "left"
        ).filter("crowd IS NULL")
        rebucketed = _bucket_by_segment(hot_members, segments, n_segments, list_length)
        buckets = small_buckets.drop("crowd").union(rebucketed)
    left, right = (
        buckets.toDF("segment", f"{side}_value", f"{side}_varying", side)
        for side in ("left", "right")
    )
    distance_lower_bound = (
        "bit_count((left[0] ^ right[0]) & ~(left_varying | right_varying))"
    )
    return (
        _neighbouring_value_pairs(buckets, segments)
        .join(left, ["segment", "left_value"])
        .join(right, ["segment", "right_value"])
        .filter("left_value != right_value OR left[0] <= right[0]")
        .filter(f"{distance_lower_bound} <= {max_distance}")
        .select("left", "right")
    )


def _segment_masks(max_distance: int) -> Column:
    """Build a literal array of each segment's ``mask`` and bit positions (``bits``).

    Top-level segments come first, followed by the sub-segments of the bits outside each of them.
    """
    n_segments = max_distance // 2 + 1

    def split_bits(bits: list[int]) -> list[list[int]]:
        return [
            bits[a:b]
            for a, b in pairwise(
                len(bits) * i // n_segments for i in range(n_segments + 1)
            )
        ]

    top_level = split_bits(list(range(64)))
    sub_segments = [
        part
        for parent in top_level
        for part in split_bits([bit for bit in range(64) if bit not in parent])
    ]
    segments = [
        {"mask": _to_signed_int64(sum(1 << bit for bit in bits)), "bits": bits}
        for bits in top_level + sub_segments
    ]
    return literal_array(segments, "struct<mask: long, bits: array<int>>")


def _hot_bucket_members(
    buckets: DataFrame, hot_keys: DataFrame, segments: Column, n_segments: int
) -> DataFrame:
    """Return the fingerprints within one bit of each hot segment value, with it as ``shared``.

    A near-duplicate pair among them also differs by at most one bit in some segment of the
    remaining bits. If two hot values are one bit apart, only the smaller includes the other's
    fingerprints.
    """
    bits = get(segments, "segment")["bits"].alias("bits")
    neighbours = hot_keys.select(
        "segment", col("value").alias("shared"), bits
    ).selectExpr(
        "segment",
        "shared",
        "explode(array_append(transform(bits, bit -> shared ^ shiftleft(1L, bit)), shared)) value",
    )
    neighbours = neighbours.join(hot_keys, _BUCKET_KEY, "left").filter(
        "crowd IS NULL OR shared <= value"
    )
    return salted_join(buckets, neighbours, _BUCKET_KEY, "list[0]").selectExpr(
        "explode(list) AS fingerprint",
        f"(segment + 1) * {n_segments} AS first",
        "shared",
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _bucket_by_segment(
    members: DataFrame, segments: Column, n_segments: int, list_length: int
) -> DataFrame:
    """Store fingerprints bucketed by ``segment`` and ``value``, at most ``list_length`` per row.

    Each fingerprint is indexed under ``n_segments`` segments starting at ``first``, with its
    ``shared`` bits included in each value. ``varying`` masks the bits that differ within a bucket.
    The range partitioning key includes the fingerprint, so a hot value is spread across tasks.
    """
    segment_col = expr(f"explode(sequence(first, first + {n_segments - 1})) AS segment")
    value = col("fingerprint").bitwiseAND(get(segments["mask"], "segment"))
    entries = members.select("*", segment_col).select(
        "segment", value.bitwiseOR(col("shared")).alias("value"), "fingerprint"
    )

    def build_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment, value, members = (values.to_numpy() for values in batch.columns)
            is_start = np.append(
                True, (segment[1:] != segment[:-1]) | (value[1:] != value[:-1])
            )
            bounds = _split_large_buckets(members, is_start, list_length)
            starts = bounds[:-1]
            varying = np.bitwise_or.reduceat(members, starts) ^ np.bitwise_and.reduceat(
                members, starts
            )
            yield pa.record_batch(
                [segment[starts], value[starts], varying, pack_lists(members, bounds)],
                names=["segment", "value", "varying", "list"],
            )

    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    buckets = sorted_entries.mapInArrow(
        build_buckets, "segment int, value long, varying long, list array<long>"
    )
    return store(buckets, "segment-lists")


def _split_large_buckets(
    members: np.ndarray, is_start: np.ndarray, list_length: int
) -> np.ndarray:
    """Split oversized sorted buckets at their highest varying bit and return all bucket offsets."""
    bit_diffs = (members ^ np.roll(members, 1)).view(np.uint64)
    while True:
        bounds = np.append(np.flatnonzero(is_start), len(members))
        lengths = np.diff(bounds)
        if lengths.max() <= list_length:
            return bounds
        bit_diffs[is_start] = 0
        is_highest = bit_diffs == np.repeat(
            np.maximum.reduceat(bit_diffs, bounds[:-1]), lengths
        )
        is_start = is_start | (is_highest & np.repeat(lengths > list_length, lengths))


def _neighbouring_value_pairs(buckets: DataFrame, segments: Column) -> DataFrame:
    """Return the pairs of values in each segment that share a single-bit wildcard variant.

    Two different values share a variant only if they differ in the wildcard bit, so variants that
    mask a 0 are joined to those that mask a 1. A value shares all its variants with itself, so its
    self-pair is emitted once instead of once per bit.
    """
    values = buckets.groupBy("segment", "value").agg(
        F.sum(size("list")).alias("members")
    )
    variants = values.select(
        "segment", "value", explode(get(segments, "segment")["bits"]).alias("wildcard")
    ).withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    join_keys = ["variant", "wildcard", "segment"]
    masked_zero, masked_one = (
        variants.filter(f"variant {operator} value").select(*join_keys)
        for operator in ("=", "!=")
    )
    # Force a sort-merge join: Spark underestimates the exploded variants and might broadcast them.
    one_bit_apart = masked_zero.join(masked_one.hint("merge"), join_keys).selectExpr(
        "segment",
        "variant AS left_value",
        "variant | shiftleft(1L, wildcard) AS right_value",
    )
    return one_bit_apart.union(
        values.filter("members > 1").select("segment", "value", "value")
    )


def _verify_candidates(candidates: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of each row's ``left``/``right`` pairs within ``max_distance``."""
    left, left_bounds = unpack_lists(candidates["left"])
    right, right_bounds = unpack_lists(candidates["right"])
    row_ids = segment_ids(left_bounds)
    right_starts = right_bounds[row_ids]
    right_counts = np.diff(right_bounds)[row_ids]
    forests = [(left[:0], left[:0])]
    for chunk in chunk_slices(right_counts, _COMPARISONS_PER_BATCH):
        src = np.repeat(left[chunk], right_counts[chunk])
        dst = right[concat_ranges(right_starts[chunk], right_counts[chunk])]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        forests.append(reduce_to_star_forest(src[is_match], dst[is_match]))
    nodes, roots = reduce_to_star_forest(*map(np.concatenate, zip(*forests)))
    return pa.record_batch({"node": nodes, "other": roots})
