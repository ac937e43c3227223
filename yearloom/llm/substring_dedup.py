"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

1. Suffixes are sampled at *anchors*, chosen so that identical windows have anchors at the same
   offsets. The tree is therefore sparse but misses no repeat. A suffix holds only the words of the
   windows that selected its anchor. Suffixes whose leading words are unique are pruned, since
   they would be leaves with no deep ancestor.
2. Identical suffixes are deduplicated and counted. They are then partitioned by prefix, with each
   prefix extended until its suffixes fit in memory, and the prefixes are packed into groups.
3. A task builds each group's subtree from the actual words, and extracts the maximal repeats from
   its deep internal nodes.
4. The repeats are joined back to their documents as word spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from yearloom.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    segment_ids,
    pack_bytes,
    pack_lists,
    segment_sums,
    make_struct_array,
    text_chunks,
    unpack_bytes,
    unpack_lists,
)
from yearloom.llm.corpus import (
    join_annotations,
    row_hash,
    row_key_columns,
    row_number_columns,
    make_text_udf,
    sanitize_text,
    with_struct_fields,
)
from yearloom.llm.suffix_trees import find_anchors, repeat_reach
from yearloom.llm.words import Words
from yearloom.operators.joins import broadcast_if_small, salted_join
from yearloom.operators.partitioning import (
    repartition_groups_round_robin,
    target_rows_per_task,
)
from yearloom.sources.scratch import store

MAX_SUFFIXES_PER_GROUP = 20_000

_WORDS_PER_BATCH = 1 << 17


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, group_suffixes: int = MAX_SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove :func:`repeated_spans` from ``text``; add ``n_removed`` and the original ``n_words``.

    Each word is removed with its trailing whitespace, and the rest of the text is unchanged. All
    rows are kept; null text becomes empty. The texts are joined to annotations twice, which
    shuffles them twice unless they are bucketed by row number.
    """
    spans = repeated_spans(docs, window, group_suffixes)
    spans_by_row = spans.groupBy(*row_key_columns(docs)).agg(
        expr("collect_set(struct(start, stop)) AS spans")
    )
    joined, annotation_col = join_annotations(
        docs, store(spans_by_row, "repeated-spans")
    )
    remove_spans_udf = make_text_udf(
        lambda: _remove_spans, "struct<text: string, n_words: long, n_removed: long>"
    )
    row_spans = col(annotation_col)["spans"]
    return with_struct_fields(
        joined, remove_spans_udf(col("text"), row_spans["start"], row_spans["stop"])
    ).drop(annotation_col)


def repeated_spans(
    docs: DataFrame, window: int = 35, group_suffixes: int = MAX_SUFFIXES_PER_GROUP
) -> DataFrame:
    """Return repeated word spans as ``doc_id``, ``row_hash``, zero-based ``start`` and ``stop``.

    Spans may overlap. They cover exactly the sequences of ``window`` words that also occur
    elsewhere, in the same text or another, including the first occurrence. Each row counts
    regardless of its id, so duplicate rows match each other. Texts shorter than ``window`` words
    have no spans.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    seed_words = math.ceil(window / 3)
    suffixes = store(_candidate_suffixes(docs, window, seed_words), "suffixes")
    return _find_repeat_spans(
        suffixes, row_key_columns(docs), window, seed_words, group_suffixes
    )


def _suffix_digest() -> Column:
    """Return the 128-bit digest used to join subtree results back to their suffixes."""
    return unhex(md5(concat_ws("\n", "before", "after"))).alias("digest")


def _candidate_suffixes(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Return the anchored suffixes whose first ``seed_words`` words may match another suffix's."""

    def compute_seed_hashes(texts: pa.Array) -> pa.Array:
        anchors = find_anchors(Words(texts), window, seed_words)
        return pack_lists(anchors.seed_hash.view(np.int64), anchors.bounds)

    seeds = make_text_udf(lambda: compute_seed_hashes, "array<long>")(col("text"))
    key_cols = row_key_columns(docs)
    key_exprs = ["doc_id", row_hash(), *row_number_columns(docs)]
    anchors = docs.select(*key_exprs, seeds.alias("seeds")).select(
        *key_cols,
        size("seeds").alias("n_anchors"),
        posexplode("seeds").alias("anchor", "seed"),
    )
    # first() is safe, as only single-row groups are used. A hash collision just prevents pruning.
    anchor_cols = [*key_cols, "n_anchors", "anchor"]
    seed_counts = anchors.groupBy("seed").agg(
        count("*").alias("n"), *(first(name).alias(name) for name in anchor_cols)
    )
    unique_anchors = (
        seed_counts.filter("n = 1")
        .groupBy(*anchor_cols[:-1])
        .agg(collect_list("anchor").alias("skip"))
    )
    texts = docs.select("doc_id", "text", *row_number_columns(docs))
    joined, annotation_col = join_annotations(
        texts, store(unique_anchors, "unique-anchors")
    )
    annotation = col(annotation_col)
    candidate_docs = joined.filter(
        annotation.isNull() | (size(annotation["skip"]) < annotation["n_anchors"])
    ).select(
        *key_exprs,
        sanitize_text(col("text")).alias("text"),
        annotation["skip"].alias("skip"),
    )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                yield from _suffix_batches(batch[chunk], window, seed_words)

    key_ddl = candidate_docs.select(*key_cols).schema.toDDL()
    schema = f"{key_ddl}, position long, before string, after string"
    return candidate_docs.mapInArrow(extract_suffixes, schema).select(
        "*", _suffix_digest(), lit(1).alias("count")
    )


def _suffix_batches(
    batch: pa.RecordBatch, window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])
    anchors = find_anchors(words, window, seed_words)
    skipped, skipped_bounds = unpack_lists(batch["skip"])
    anchor_row_ids = segment_ids(anchors.bounds)
    selected = np.delete(
        np.arange(len(anchor_row_ids)),
        anchors.bounds[segment_ids(skipped_bounds)] + skipped,
    )
    for chunk in chunk_slices(
        (anchors.stop - anchors.first)[selected], _WORDS_PER_BATCH
    ):
        anchor_ids = selected[chunk]
        row_ids, position = anchor_row_ids[anchor_ids], anchors.position[anchor_ids]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_ids) for name in batch.schema.names[:-2]},
                "position": position - words.bounds[row_ids],
                "before": words.joined(anchors.first[anchor_ids], position),
                "after": words.joined(position, anchors.stop[anchor_ids]),
            }
        )


def _find_repeat_spans(
    suffixes: DataFrame,
    key_cols: list[str],
    window: int,
    max_prefix: int,
    group_suffixes: int,
) -> DataFrame:
    """Return ``key_cols``, ``start`` and ``stop`` for each stored suffix that is part of a repeat.

    Each input row represents ``count`` occurrences. Suffixes that share a repeat must have the same
    first ``max_prefix`` words.
    """
    suffix_counts = suffixes.groupBy("digest", "before", "after").agg(
        F.sum("count").alias("count")
    )
    distinct = store(suffix_counts, "distinct-suffixes")
    n_suffixes = distinct.count()
    capacity = target_rows_per_task(suffixes.sparkSession, n_suffixes, group_suffixes)
    regular_suffixes, hot_suffixes = split_by_prefix(distinct, capacity, max_prefix)
    n_groups = max(1, math.ceil(n_suffixes / capacity))
    match_lengths = store(
        _subtree_match_lengths(regular_suffixes, n_groups, window), "repeat-reach"
    )
    if hot_suffixes is not None:
        match_lengths = match_lengths.union(
            store(
                _hot_prefix_match_lengths(hot_suffixes, window, group_suffixes),
                "repeat-reach",
            )
        )
    occurrences = suffixes.select("digest", *key_cols, "position")
    salt = ", ".join([*key_cols, "position"])
    matches = salted_join(occurrences, match_lengths, ["digest"], salt)
    return matches.selectExpr(
        *key_cols, "position - back AS start", "position + ahead AS stop"
    )


def split_by_prefix(
    suffixes: DataFrame, capacity: int, max_prefix: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each suffix a ``prefix`` hash shared by at most ``capacity`` suffixes.

    Prefixes start at one word; hot prefixes are doubled in length and recounted. Suffixes whose
    prefix is still over capacity at ``max_prefix`` words are returned as a second DataFrame, which
    is ``None`` if there are none.
    """

    def hash_prefix(length: int) -> Column:
        return xxhash64(substring_index("after", " ", length))

    length = 1
    prefixed = suffixes.withColumns(
        {"prefix": hash_prefix(length), "is_open": lit(True)}
    )
    while True:
        sizes = (
            prefixed.filter("is_open").groupBy("prefix").agg(count("*").alias("size"))
        )
        hot_prefixes = sizes.filter(col("size") > capacity).selectExpr(
            "prefix", "true AS is_open"
        )
        hot_prefixes = store(hot_prefixes, "frequent-prefixes")
        if hot_prefixes.isEmpty():
            return prefixed.drop("is_open"), None
        prefixed = prefixed.drop("is_open").join(
            broadcast_if_small(hot_prefixes), "prefix", "left"
        )
        if length == max_prefix:
            return prefixed.filter("is_open IS NULL").drop("is_open"), prefixed.filter(
                "is_open"
            )
        length = min(2 * length, max_prefix)
        extended_prefix = when(col("is_open"), hash_prefix(length)).otherwise(
            col("prefix")
        )
        prefixed = prefixed.withColumn("prefix", extended_prefix)


def _subtree_match_lengths(
    suffixes: DataFrame, n_groups: int, window: int
) -> DataFrame:
    """Return the ``digest`` and match lengths (``back``, ``ahead``) of each suffix in a repeat."""

    def compute_match_lengths(group: pa.Table) -> pa.Table:
        before, after = (group[side].combine_chunks() for side in ("before", "after"))
        back, ahead = repeat_reach(before, after, group["count"].to_numpy(), window)
        return pa.table(
            {"digest": group["digest"], "back": back, "ahead": ahead}
        ).filter(ahead > 0)

    grouped = suffixes.withColumn("prefix", pmod("prefix", lit(n_groups)).cast("int"))
    return (
        repartition_groups_round_robin(grouped, "prefix", n_groups)
        .groupBy("prefix")
        .applyInArrow(compute_match_lengths, "digest binary, back long, ahead long")
    )


def _hot_prefix_match_lengths(
    hot_suffixes: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return match lengths for suffixes whose longest allowed prefix is too hot for one subtree.

    Such a prefix is a common phrase that appears in many different contexts. Each suffix is
    exploded into one suffix per window. These have no preceding context, so their prefixes can
    grow to the full window, which identifies a single distinct suffix.
    """
    words = hot_suffixes.selectExpr(
        "digest AS anchor",
        "count",
        "size(array_remove(split(before, ' '), '')) AS n_before",
        "array_remove(split(concat_ws(' ', before, after), ' '), '') AS words",
    )
    starts = words.selectExpr(
        "*", f"explode(sequence(0, size(words) - {window})) AS start"
    )
    windows = starts.selectExpr(
        "anchor",
        "count",
        "CAST(start - n_before AS LONG) AS position",
        "'' AS before",
        f"array_join(slice(words, start + 1, {window}), ' ') AS after",
    )
    windows = store(windows.select("*", _suffix_digest()), "suffixes")
    spans = _find_repeat_spans(windows, ["anchor"], window, window, group_suffixes)
    return spans.groupBy(col("anchor").alias("digest")).agg(
        (-F.min("start")).alias("back"), F.max("stop").alias("ahead")
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    words = Words(texts)
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    for endpoints, delta in ((starts, 1), (stops, -1)):
        positions, bounds = unpack_lists(endpoints)
        np.add.at(coverage_deltas, words.bounds[segment_ids(bounds)] + positions, delta)
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    data, bounds = unpack_bytes(texts)
    # Split the bytes into each text's leading whitespace and each word plus trailing whitespace.
    split_offsets = np.insert(words.origins, words.bounds[:-1], bounds[:-1])
    keep_mask = np.repeat(
        np.insert(~is_removed, words.bounds[:-1], True),
        np.diff(split_offsets, append=len(data)),
    )
    cleaned_texts = pack_bytes(
        data[keep_mask], lengths_to_offsets(segment_sums(keep_mask, bounds))
    ).cast(pa.string())
    return make_struct_array(
        text=cleaned_texts,
        n_words=words.counts,
        n_removed=segment_sums(is_removed, words.bounds),
    )
