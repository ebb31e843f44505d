"""Iterative graph algorithms implemented with joins and aggregations.

Each algorithm checkpoints its state to the shared folder, which truncates lineage and limits
recomputation to one step if an executor is lost. Nodes are ``bigint`` keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from wardledger.functions.measures import or_zero
from wardledger.operators.aggregates import top_n_per_group
from wardledger.operators.joins import lookup
from wardledger.operators.skew import SkewProfile
from wardledger.operators.unions import union_by_name
from wardledger.operators.windows import with_group_totals
from wardledger.sources.folders import RollingCheckpoint, stage

RANK_STEPS_PER_STAGE = 5
# The gain from a label change must exceed the floating-point error of a sum.
MIN_MODULARITY_GAIN = 1e-6

_VIRTUAL_SINK_NODE = 0


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns each node that has an edge to another node, under the name of the first column, with the
    lowest node of its component as ``group_key`` and the component size as ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, shrinking the graph over a logarithmic number of iterations.
    """
    edges = input_edges.toDF("node", "other")
    contractions = []
    while True:
        edges = edges.filter("node != other").selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = stage(edges.distinct(), "group-edges")
        if edges.isEmpty():
            break
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        skew = SkewProfile(symmetric_edges, "node").hot("node")
        merge_targets = _choose_merge_targets(symmetric_edges, len(contractions))
        contractions.append((merge_targets, skew))
        for endpoint in ("node", "other"):
            edges = lookup(
                edges,
                merge_targets.toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                skew=skew,
            )
        edges = edges.selectExpr("node_leader AS node", "other_leader AS other")

    labels = edges.toDF("node", "leader")
    for merge_targets, skew in reversed(contractions):
        merged = lookup(
            merge_targets, labels.toDF("leader", "later_leader"), "leader", "left", skew
        )
        labels = merged.select(
            "node", coalesce("later_leader", "leader").alias("leader")
        )
    component_aggs = {"group_key": F.min("node"), "group_size": count("*")}
    components = with_group_totals(
        stage(labels, "group-leaders"), "leader", component_aggs
    )
    return components.select(col("node").alias(input_edges.columns[0]), *component_aggs)


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Choose the node that each node merges into during one contraction step.

    On odd steps a leaf node always merges into its only neighbour, which collapses a star of any
    size at once. Doing this on every step would let two adjacent leaves swap indefinitely.
    """
    node_struct, neighbour_struct = (
        f"struct(xxhash64({step}, {endpoint}), {endpoint} AS leader)"
        for endpoint in edges.columns
    )
    merge_target = expr(f"min(least({node_struct}, {neighbour_struct})).leader")
    if step % 2:
        merge_target = when(count("*") == 1, F.min("other")).otherwise(merge_target)
    return edges.groupBy("node").agg(merge_target.alias("leader"))


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each row of acyclic ``(node, parent)`` edges.

    Pointer jumping doubles the path length on every step, so a chain of n edges takes log n steps.
    """
    pending = edges.toDF("node", "root").selectExpr(
        "*", "1 AS depth", "false AS is_settled"
    )
    resolved_dfs = []
    while not resolved_dfs or not pending.isEmpty():
        ancestors = union_by_name([pending, *resolved_dfs]).toDF(
            "root", "further", "more_depth", "ends_there"
        )
        paths = lookup(pending, ancestors, "root", "left").selectExpr(
            "node",
            "coalesce(further, root) AS root",
            "depth + coalesce(more_depth, 0) AS depth",
            "coalesce(ends_there, true) AS is_settled",
        )
        paths = stage(paths, "tree-paths")
        resolved_dfs.append(paths.filter("is_settled"))
        pending = paths.filter("NOT is_settled")
    return union_by_name(resolved_dfs).drop("is_settled")


def page_rank(edges: DataFrame, num_steps: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges with positive node IDs.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. The score of a sink (a node with
    no outgoing edges) is distributed uniformly across all nodes.
    """
    edges = stage(edges.toDF("source", "target", "weight"), "rank-edges")
    nodes = stage(
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, taken, given)"
        )
        .groupBy("node")
        .agg(F.sum("taken").alias("weight_in"), F.sum("given").alias("weight_out")),
        "rank-nodes",
    )
    num_nodes, num_sinks = nodes.agg(
        count("*"), count_if(col("weight_out") == 0)
    ).first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    transitions = stage(
        _transition_probabilities(edges, nodes, num_nodes), "rank-flows"
    )
    skew = SkewProfile(transitions, "source")
    uniform_score = when(
        col("target") == _VIRTUAL_SINK_NODE, num_sinks / num_nodes
    ).otherwise(1 / num_nodes)
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("share") * col("score")
    )
    scores = transitions.select("target").distinct().select("target", uniform_score)
    checkpoint = RollingCheckpoint(edges.sparkSession, "rank-scores")
    for step in range(1, num_steps + 1):
        contributions = lookup(
            transitions, scores.toDF("source", "score"), "source", skew=skew
        )
        scores = contributions.groupBy("target").agg(updated_score.alias("score"))
        if step % RANK_STEPS_PER_STAGE == 0 and step < num_steps:
            scores = checkpoint.advance(scores)
    return nodes.join(scores.toDF("node", "score"), "node")


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, num_nodes: int
) -> DataFrame:
    """Compute the transition probabilities between nodes, including a virtual sink node.

    The virtual node holds the total score of all sinks: it mirrors their incoming edges and links
    to every node. Each iteration is then one join and one aggregation, with no total to collect.
    """
    skew = SkewProfile(edges, "source", "target")
    out_weights = nodes.selectExpr("node AS source", "weight_out")
    normalised_edges = lookup(edges, out_weights, "source", skew=skew).selectExpr(
        "source", "target", "weight / weight_out AS share"
    )
    targets = nodes.selectExpr("node AS target", "weight_out = 0 AS to_sink")
    virtual_out_edges = targets.withColumns(
        {"source": lit(_VIRTUAL_SINK_NODE), "share": lit(1 / num_nodes)}
    )
    transitions = union_by_name(
        [lookup(normalised_edges, targets, "target", skew=skew), virtual_out_edges]
    )
    virtual_in_edges = transitions.filter(
        col("to_sink") | (col("source") == _VIRTUAL_SINK_NODE)
    ).groupBy("source")
    virtual_in_edges = virtual_in_edges.agg(
        or_zero(F.sum(when(col("to_sink"), col("share")))).alias("share")
    )
    return union_by_name(
        [
            transitions.drop("to_sink"),
            virtual_in_edges.withColumn("target", lit(_VIRTUAL_SINK_NODE)),
        ]
    )


def detect_communities(edges: DataFrame, max_steps: int) -> DataFrame:
    """Detect communities of members that share many tokens in a bipartite graph.

    ``edges`` has distinct ``(member, token, holders)`` rows, where ``holders`` is the token's
    degree and must be at least two. Returns ``member`` and ``label`` for communities of two or more
    members, each of which is connected by shared tokens.

    Uses label propagation with a modularity penalty (Barber and Clark, 2009), propagating through
    tokens to avoid generating member pairs. A member moves only to a strictly better label.
    Iteration stops when none can, and raises ``ConvergenceError`` if that takes over ``max_steps``.
    """
    edges = edges.toDF("member", "token", "holders")
    skew = SkewProfile(edges, "member", "token")
    labels = edges.groupBy("member").agg(count("*").alias("degree"))
    labels = stage(labels.withColumn("label", col("member")), "community-labels")
    total_degree = labels.agg(F.sum("degree")).first()[0] or 1
    checkpoint = RollingCheckpoint(edges.sparkSession, "community-wishes")
    for step in range(max_steps):
        proposals = checkpoint.advance(
            _propose_label_moves(edges, labels, total_degree, skew, step)
        )
        if proposals.filter(isnotnull("better")).isEmpty():
            final_labels = proposals.select("member", "label")
            return _split_disconnected_communities(
                lookup(edges, final_labels, "member", skew=skew), skew
            )
        # Synchronous updates could make labels oscillate. Accept a move only if the new label is
        # lower in a pseudo-random order, or otherwise with probability 1/3.
        may_move = f"""better IS NOT NULL AND (
            xxhash64({step}, better) < xxhash64({step}, label) OR pmod(hash({step}, member), 3) = 0
        )"""
        labels = proposals.selectExpr(
            "member", "degree", f"if({may_move}, better, label) AS label"
        )
    raise ConvergenceError(
        f"members were still changing groups after {max_steps} steps"
    )


def _propose_label_moves(
    edges: DataFrame, labels: DataFrame, total_degree: int, skew: SkewProfile, step: int
) -> DataFrame:
    """Return the labels, with ``better`` set for each member whose move would raise modularity.

    Each token's two most frequent labels are candidates, so a member's own label cannot hide every
    alternative. A label's support is its share of the token's other members, summed over the
    member's tokens.
    """
    weighted_labels = with_group_totals(labels, "label", {"volume": F.sum("degree")})
    candidates = _with_candidate_labels(
        lookup(edges, weighted_labels, "member", skew=skew), skew, step
    )
    # Both per-member aggregations share one shuffle, except for members too large for one task.
    hot_members = skew.hot("member")
    proposals = _select_best_labels(
        candidates.filter(~hot_members.contains()).repartition("member"), total_degree
    )
    return (
        union_by_name(
            [
                proposals,
                _select_best_labels(
                    candidates.filter(hot_members.contains()), total_degree
                ),
            ]
        )
        if hot_members
        else proposals
    )


def _with_candidate_labels(
    labelled_edges: DataFrame, skew: SkewProfile, step: int
) -> DataFrame:
    """Add the label's frequency within the token (``alike``) and alternative labels (``offers``).

    Regular tokens need one shuffle for both columns. Hot tokens use a distributed aggregation.
    """
    hot_tokens = skew.hot("token")
    token_window = Window.partitionBy("token")
    order_by = [desc("alike"), xxhash64(lit(step), "token", "label")]
    candidate_struct = struct("label", "volume", "alike")
    label_window = token_window.orderBy("label").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    candidates = (
        labelled_edges.filter(~hot_tokens.contains())
        .withColumn("alike", count("*").over(label_window))
        .withColumn("place", dense_rank().over(token_window.orderBy(*order_by)))
        .withColumn(
            "offers",
            collect_set(when(col("place") <= 2, candidate_struct)).over(token_window),
        )
        .drop("place")
    )
    if hot_tokens:
        hot_edges = labelled_edges.filter(hot_tokens.contains())
        label_counts = hot_edges.groupBy("token", "label", "volume").agg(
            count("*").alias("alike")
        )
        top_labels = top_n_per_group(
            label_counts, "token", order_by, 2, "place"
        ).groupBy("token")
        top_labels = top_labels.agg(collect_list(candidate_struct).alias("offers"))
        hot_edges = lookup(
            hot_edges, label_counts.drop("volume"), ["token", "label"], skew=skew
        )
        candidates = union_by_name(
            [candidates, lookup(hot_edges, top_labels, "token", skew=skew)]
        )
    other_labels = expr("filter(offers, offer -> offer.label != label)")
    return candidates.withColumn("offers", other_labels).drop("token")


def _select_best_labels(candidates: DataFrame, total_degree: int) -> DataFrame:
    """Set ``better`` to each member's highest-gain label, or null if its current label is best."""
    exploded_candidates = candidates.selectExpr(
        "member",
        "degree",
        "label",
        "holders",
        """inline(array_append(
            offers, named_struct('label', label, 'volume', volume - degree, 'alike', alike - 1)
        )) AS (choice, others_volume, backers)""",
    )
    gain = f"sum(backers / (holders - 1)) - degree * (others_volume / {total_degree})"
    return (
        exploded_candidates.groupBy(
            "member", "degree", "label", "choice", "others_volume"
        )
        .agg(expr(f"{gain} + if(choice = label, {MIN_MODULARITY_GAIN}, 0) AS gain"))
        .groupBy("member", "degree", "label")
        .agg(
            expr(
                "nullif(max_by(choice, struct(round(gain, 9), -choice)), label) AS better"
            )
        )
    )


def _split_disconnected_communities(
    labelled_edges: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Split communities into connected components, since bridging members may have moved out."""
    member_edges = with_group_totals(
        labelled_edges, ["token", "label"], {"first": F.min("member")}, skew
    )
    components = connected_components(member_edges.select("member", "first"))
    return components.selectExpr("member", "group_key AS label")
