"""Build a prefix tree of conversation turns as a z-fast trie.

The trie shows which prefixes are shared, and how many words training saves by computing each once.

A conversation is represented by its *path*: a 128-bit hash of each of its prefixes. The trie is a
table of compacted nodes, each with the path segment that leads to it. An inner node is keyed by its
*handle*, the prefix at the two-fattest depth of its edge, which is the depth with the most trailing
zero bits. A fat binary search can then find where a path exits the trie with a number of joins that
is logarithmic in the maximum branch depth (Belazzougui, Boldi and Vigna, 2010).

Paths are inserted in random batches that grow geometrically. A common prefix is therefore in the
trie before most of the paths that share it, and few paths in a batch exit at the same point with
the same next turn: at most about ``growth`` times the logarithm of the path count. Identical
conversations are deduplicated into one path, and joins on hot nodes are salted.

Long conversations are split into *layers* of bounded depth. Each is a separate path that starts
where the previous one ends, so all layers are inserted together and no task receives all the turns
of a long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lag,
    lead,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from yearloom.llm.conversations import TURN_ORDER, turn_marks
from yearloom.llm.corpus import WORD_PATTERN
from yearloom.operators.joins import salted_join
from yearloom.operators.ordering import number_rows_per_group
from yearloom.operators.reshape import union_by_name
from yearloom.sources.scratch import Workspace, store
from yearloom.sources.tables import empty_table

BATCH_GROWTH = 32
LAYER_TURNS = 256

# An edge's hashes and cumulative word counts run from its parent, at depth ``top``, to its node.
# Depths are relative to the layer's ``base``.
_EDGES_SCHEMA = "base bigint, top int, prefixes array<binary>, words array<bigint>, is_inner boolean"
_DEPTH_EXPR = "top + size(prefixes) - 1"
_NODE_EXPR = "element_at(prefixes, -1)"
_ROOT_EXPR = "unhex(repeat('0', 32))"
_LAYER_KEY = ["conversation", "base"]


@dataclass(frozen=True)
class ConversationTrie:
    """A trie's compacted ``edges``, its distinct ``paths`` and every conversation's ``layers``."""

    edges: DataFrame
    paths: DataFrame
    layers: DataFrame

    def ends(self) -> DataFrame:
        """Return each ``conv_id`` with its terminal ``node``."""
        return self.layers.filter("is_last").select("conversation.conv_id", "node")

    def nodes(self) -> DataFrame:
        """Return one row for the root and one per distinct prefix, or no rows for an empty trie.

        ``node`` and ``parent`` are hashes. ``conv_id`` is the smallest id among the ``n_convs``
        conversations with the prefix, and ``parent_conv_id`` is the parent's. ``n_leaves`` and
        ``saved_tokens`` cover the node and its descendants. A node saves the word count of its last
        turn for all but one of its conversations.
        """
        totals = store(_subtree_totals(self), "trie-totals")
        root = self.edges.sparkSession.range(1).selectExpr(
            "0L", "-1", f"array(NULL, {_ROOT_EXPR})", "array(0L, 0L)", "true"
        )
        endpoint_exprs = (
            f"{_NODE_EXPR} AS node",
            "prefixes[0] AS fork",
            "element_at(words, -1) AS all_words",
        )
        compacted = self.edges.union(root).selectExpr("*", *endpoint_exprs)
        child_counts = compacted.groupBy(col("fork").alias("node")).count()
        node_stats = compacted.join(totals.hint("merge"), "node").join(
            child_counts, "node", "left"
        )
        parents = totals.selectExpr("node AS fork", "conv_id AS fork_conv_id")
        edges = salted_join(
            store(node_stats, "trie-nodes"), parents, ["fork"], "node", "left"
        )
        explode_nodes_expr = """inline(transform(sequence(1, size(prefixes) - 1), i -> named_struct(
            'node', prefixes[i],
            'parent', prefixes[i - 1],
            'depth', base + top + i,
            'parent_conv_id', IF(i = 1, fork_conv_id, conv_id),
            'n_children', IF(i = size(prefixes) - 1, coalesce(count, 0L), 1L),
            'saved_tokens', saved_below + (n_convs - 1) * (all_words - words[i - 1]))))"""
        return edges.selectExpr("conv_id", "n_convs", "n_leaves", explode_nodes_expr)


def build_trie(
    turns: DataFrame,
    extra_conv_ids: DataFrame | None = None,
    growth: int = BATCH_GROWTH,
    layer_turns: int = LAYER_TURNS,
) -> ConversationTrie:
    """Build a trie from a table of turns. Turns are equal if their roles and texts match.

    Any ``conv_id`` in ``extra_conv_ids`` that has no turns is also included, and ends at the root.
    Duplicate rows count as separate turns; see :mod:`yearloom.llm.conversations` for how nulls,
    ties and extra columns are handled. The first batch has about ``growth`` paths. The resulting
    nodes do not depend on ``growth`` or ``layer_turns``.
    """
    if growth < 2 or layer_turns < 1:
        raise ValueError("batches must at least double, and a layer must hold a turn")
    with Workspace(turns.sparkSession) as workspace:
        layers = store(
            _layers(turns, extra_conv_ids, layer_turns), "conversation-layers"
        )
        distinct_paths = layers.groupBy("node").agg(
            count("*").alias("copies"),
            F.min("conversation.conv_id").alias("conv_id"),
            bool_and("is_last").alias("is_last"),
            *(any_value(name).alias(name) for name in ("base", "prefixes", "words")),
        )
        distinct_paths = store(distinct_paths, "distinct-paths")
        edges, inserted_batches = empty_table(turns.sparkSession, _EDGES_SCHEMA), []
        for batch in _batches(distinct_paths, growth):
            inserted_batches.append(
                store(
                    _resolve_insert_conflicts(locate_exits(batch, edges)),
                    "placed-paths",
                )
            )
            edges = store(_insert_paths(inserted_batches[-1], edges), "trie-edges")
        workspace.keep_only(layers, edges, *inserted_batches)
    return ConversationTrie(edges, union_by_name(inserted_batches), layers)


def _layers(
    turns: DataFrame, extra_conv_ids: DataFrame | None, layer_turns: int
) -> DataFrame:
    """Return each layer's ``prefixes`` and cumulative ``words`` by depth, and its last ``node``.

    A prefix hash is the XOR of its turns' hashes, each of which includes the turn's depth. Layers
    can therefore be hashed independently, then offset by the XOR of all preceding layers.
    """
    turn_metadata = store(
        turn_marks(turns, regexp_count("text", lit(WORD_PATTERN)).alias("words")),
        "turns",
    )
    hashed = number_rows_per_group(
        turn_metadata, ["conv_id"], TURN_ORDER, "depth"
    ).selectExpr(
        "struct(conv_id) AS conversation",
        f"(depth - 1) DIV {layer_turns} * {layer_turns} AS base",
        "depth",
        "xxhash64(0, depth, content) AS high",
        "xxhash64(1, depth, content) AS low",
        "words",
    )
    aggs = {"high": bit_xor("high"), "low": bit_xor("low"), "words": F.sum("words")}
    layer_window = Window.partitionBy(*_LAYER_KEY).orderBy("depth")
    step = struct(
        "depth", *(agg.over(layer_window).alias(name) for name, agg in aggs.items())
    )
    running_totals = hashed.withColumn("step", step)
    layer_steps = running_totals.groupBy(*_LAYER_KEY).agg(
        sort_array(collect_list("step")).alias("steps")
    )

    conversation_window = Window.partitionBy("conversation").orderBy("base")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    layer_totals = hashed.groupBy(*_LAYER_KEY).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    hash_offsets = layer_totals.select(
        *_LAYER_KEY,
        *(aggs[half].over(preceding_window).alias(half) for half in ("high", "low")),
        lead("base").over(conversation_window).isNull().alias("is_last"),
    )
    if extra_conv_ids is not None:
        extra_keys = (
            extra_conv_ids.select("conv_id")
            .dropna()
            .distinct()
            .selectExpr("struct(conv_id)", "0L")
        )
        hash_offsets = hash_offsets.join(
            extra_keys.toDF(*_LAYER_KEY), _LAYER_KEY, "full"
        )
    hash_offsets = hash_offsets.fillna({"high": 0, "low": 0, "is_last": True})
    prefix_expr = "unhex(lpad(hex(high ^ h), 16, '0') || lpad(hex(low ^ l), 16, '0'))"
    high, low, words = (
        f"concat(array(0L), coalesce(steps.{name}, array()))" for name in aggs
    )
    path_exprs = (
        f"zip_with({high}, {low}, (h, l) -> {prefix_expr}) AS prefixes",
        f"{words} AS words",
    )
    layers = hash_offsets.join(layer_steps.hint("merge"), _LAYER_KEY, "left")
    return layers.selectExpr(*_LAYER_KEY, "is_last", *path_exprs).withColumn(
        "node", expr(_NODE_EXPR)
    )


def _batches(paths: DataFrame, growth: int) -> Iterator[DataFrame]:
    n_paths = max(1, paths.count())
    bucket = pmod(xxhash64("node"), lit(n_paths))
    start = 0
    stop = growth
    while start < n_paths:
        yield paths.filter((bucket >= start) & (bucket < stop))
        start, stop = stop, stop * growth


def two_fattest(low: str, high: str) -> Column:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return expr(f"({high}) & shiftleft(-1, length(bin(({low}) ^ ({high}))) - 1)")


def locate_exits(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the depths of each path's last inner node (``low``) and longest match (``reached``).

    A probe at a depth that the path shares with an inner node is that node's handle, because it is
    the two-fattest depth of an interval containing the node's edge. A hit therefore advances
    ``low`` to that node, and a miss rules out the probed depth and all greater ones.
    """
    inner_nodes = edges.filter("is_inner").select(
        get("prefixes", two_fattest("top", _DEPTH_EXPR) - col("top")).alias("handle"),
        expr(f"{_DEPTH_EXPR} AS depth"),
        expr(f"{_NODE_EXPR} AS extent"),
    )
    max_depth = _max_branch_depth(edges)
    state = paths.selectExpr(
        "*", "0 AS low", f"least(size(prefixes) - 1, {max_depth}) AS high"
    )
    probe_depth = when(expr("low < high"), two_fattest("low", "high"))
    is_hit = expr("low < high AND get(prefixes, depth) = extent")
    for _ in range(max_depth.bit_length()):
        # Finished searches use their terminal node as the join key to avoid skew.
        probes = state.withColumn(
            "handle", coalesce(get("prefixes", probe_depth), "node")
        )
        narrowed = salted_join(
            probes, inner_nodes, ["handle"], "node", "left"
        ).withColumns(
            {
                "low": when(is_hit, col("depth")).otherwise(col("low")),
                "high": when(is_hit, col("high")).otherwise(
                    coalesce(probe_depth - 1, "high")
                ),
            }
        )
        state = store(narrowed.select(*state.columns), "trie-search")

    exit_edges = edges.selectExpr("prefixes[1] AS name", "prefixes AS edge")
    keyed_paths = state.withColumn(
        "name", expr("coalesce(get(prefixes, low + 1), node)")
    )
    joined = salted_join(keyed_paths, exit_edges, ["name"], "node", "left")
    matched_prefixes_expr = "filter(prefixes, (prefix, depth) -> depth <= low OR prefix = get(edge, depth - low))"
    return joined.selectExpr(
        *paths.columns, "low", f"size({matched_prefixes_expr}) - 1 AS reached"
    )


def _max_branch_depth(edges: DataFrame) -> int:
    return (
        edges.filter("is_inner")
        .agg(expr(f"coalesce(max({_DEPTH_EXPR}), 0)"))
        .first()[0]
    )


def _resolve_insert_conflicts(located_paths: DataFrame) -> DataFrame:
    """Add each path's common prefix length with earlier paths (``shared``) and that edge's ``top``.

    Paths that exit the trie with the same turn are inserted in lexicographic order. Each branches
    from its predecessor, on the edge of the nearest earlier path that branched at a smaller depth.
    """
    exit_window = Window.partitionBy(expr("coalesce(get(prefixes, reached + 1), node)"))
    exit_window = exit_window.orderBy("prefixes")
    common_depth_expr = (
        "size(filter(previous, (prefix, depth) -> prefix = get(prefixes, depth))) - 1"
    )
    earlier_depths = collect_list("shared").over(
        exit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    top_expr = (
        "coalesce(try_element_at(filter(earlier, depth -> depth < shared), -1), low)"
    )
    return (
        located_paths.withColumn("previous", lag("prefixes").over(exit_window))
        .withColumn(
            "shared", expr(f"IF(previous IS NULL, reached, {common_depth_expr})")
        )
        .withColumn("earlier", earlier_depths)
        .withColumn("top", expr(top_expr))
        .drop("previous", "earlier", "low", "reached")
    )


def _insert_paths(resolved_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Add an edge for each path's unmatched suffix, and split edges where paths branch or end."""
    suffix_edges = resolved_paths.filter("shared < size(prefixes) - 1").selectExpr(
        "base",
        "shared",
        *(f"slice({name}, shared + 1, size({name}))" for name in ("prefixes", "words")),
        "false",
    )
    split_points = (
        resolved_paths.filter("shared > top")
        .groupBy(expr("prefixes[top + 1] AS name"))
        .agg(expr("collect_set(shared - top) AS cuts"))
    )
    keyed_edges = edges.union(suffix_edges).withColumn("name", col("prefixes")[1])
    boundaries_expr = (
        "sort_array(array_union(array(0, size(prefixes) - 1), coalesce(cuts, array())))"
    )
    segments_expr = """inline(transform(slice(ends, 2, size(ends)), (last, i) -> named_struct(
        'top', top + ends[i],
        'prefixes', slice(prefixes, ends[i] + 1, last - ends[i] + 1),
        'words', slice(words, ends[i] + 1, last - ends[i] + 1),
        'is_inner', is_inner OR i < coalesce(array_size(cuts), 0))))"""
    joined = keyed_edges.join(split_points.hint("merge"), "name", "left")
    return joined.withColumn("ends", expr(boundaries_expr)).selectExpr(
        "base", segments_expr
    )


def _subtree_totals(trie: ConversationTrie) -> DataFrame:
    """Aggregate the conversations under each ``node`` at a depth where an edge can end."""
    leaf_nodes = trie.edges.filter("NOT is_inner").selectExpr(
        f"{_NODE_EXPR} AS node", "true AS is_tip"
    )
    paths = trie.paths.join(leaf_nodes.hint("merge"), "node", "left").withColumn(
        "leaves", expr("int(is_last AND is_tip IS NOT NULL)")
    )
    branch_depths_expr = (
        f"sequence(0, least(size(prefixes) - 1, {_max_branch_depth(trie.edges)}))"
    )
    depths_expr = f"filter(array_union({branch_depths_expr}, array(size(prefixes) - 1)), d -> d > 0 OR base = 0)"
    savings_struct = f"struct(prefixes[d] AS node, {_saved_words_expr('d')} AS saved)"
    savings_expr = f"inline(transform({depths_expr}, d -> {savings_struct}))"
    return (
        paths.join(_beyond(paths, trie.layers).hint("merge"), "node", "left")
        .fillna(0, ["leaves_beyond", "saved_beyond"])
        .selectExpr(
            "conv_id",
            "copies",
            "leaves + leaves_beyond AS leaves",
            "saved_beyond",
            savings_expr,
        )
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("copies").alias("n_convs"),
            expr("greatest(sum(leaves), 1) AS n_leaves"),
            expr("sum(saved + saved_beyond) AS saved_below"),
        )
    )


def _saved_words_expr(depth: str) -> str:
    """Return SQL for a path's savings below ``depth``: words in all copies minus those inserted."""
    total_words = "element_at(words, -1)"
    return f"copies * ({total_words} - words[{depth}]) - ({total_words} - words[greatest({depth}, shared)])"


def _beyond(paths: DataFrame, layers: DataFrame) -> DataFrame:
    """Sum the metrics of all deeper layers for each ``node`` at which conversations continue.

    Each distinct path is attributed to its smallest ``conv_id``, and its metrics are rolled up
    through that conversation's layers.
    """
    path_metrics = paths.filter("base > 0").selectExpr(
        "struct(conv_id) AS conversation",
        "base",
        "leaves",
        f"{_saved_words_expr('0')} AS saved",
    )
    long_conv_layers = layers.filter("base > 0 OR NOT is_last").select(
        *_LAYER_KEY, "node"
    )
    deeper_window = Window.partitionBy("conversation").orderBy(desc("base"))
    deeper_window = deeper_window.rowsBetween(Window.unboundedPreceding, -1)
    metric_columns = "leaves", "saved"
    return (
        long_conv_layers.join(path_metrics.hint("merge"), _LAYER_KEY, "left")
        .select(
            "node",
            *(F.sum(name).over(deeper_window).alias(name) for name in metric_columns),
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(f"{name}_beyond") for name in metric_columns))
    )
