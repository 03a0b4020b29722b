"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are first deduplicated into a single *node*. Each node keeps a short list of its
nearest neighbours, initialized from the leaves of random projection trees. Each iteration compares
a node's neighbours pairwise, until no new *link* (a pair that meets the similarity threshold) is
found. A list that fills with links grows to hold them, up to a limit. Recall is audited against
brute force on a sample of all nodes and a sample of unsaturated nodes; if either is too low, more
trees are built and the descent continues.

A node whose links reach the list size limit is *saturated* (the ``is_crowded`` column). Its links
are counted exactly by a tiled comparison against its whole component instead of being listed.

A leaf or neighbourhood too large for a single comparison is first searched partially, which finds
saturated clusters cheaply, and then exhaustively in tiles. The same applies to every component
that contains saturated nodes, together with its adjacent nodes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, log, log2, pi

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm import neighbours
from spendloom.llm.batches import repartition_and_sort
from spendloom.llm.classes import assign_cluster_representatives
from spendloom.operators.components import connected_components
from spendloom.operators.joins import lookup_join, salted_lookup_join
from spendloom.storage.scratch import scratch_table, stored_result

TILE_ROWS = 1024
# Sentinel lower bounds on cosine similarity: accept every candidate, or reject every candidate.
_ANY, _NONE = "-2D", "2D"


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Neighbour lists hold ``neighbours`` entries and can grow to ``max_neighbours`` links. Each
    recall audit samples ``audit_size`` nodes. The search raises an error if it does not reach
    ``min_recall`` within ``max_forests`` forests.
    """

    threshold: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 32
    leaf_size: int = 128
    audit_size: int = 1024
    min_recall: float = 0.99
    max_forests: int = 10

    def forest_shape(self, n_nodes: int) -> tuple[int, int]:
        """Return the tree count and depth at which a pair at the threshold likely shares a leaf."""
        depth = ceil(log2(max(n_nodes / self.leaf_size, 1)))
        split_probability = 1 - (1 - acos(self.threshold) / pi) ** depth
        return (
            ceil(log(0.005) / log(split_probability)) if split_probability else 1
        ), depth


@stored_result
def near_duplicates(
    embeddings: DataFrame, settings: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Find near duplicates in ``embeddings`` (``vec_id``, ``embedding``), one result per input row.

    Vectors are linked if the search finds that their double-precision cosine similarity meets the
    threshold. The result has ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in the connected component), ``kept`` (whether that id is the
    row's own) and the run's ``audited_recall``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other like any other
    identical vectors. A row with a null id is kept only if its cluster has no non-null id. Empty
    input returns an empty DataFrame.
    """
    hashed_vectors = _with_vector_digest(embeddings)
    # Materialize once so that the generated node ids stay stable.
    nodes = scratch_table(
        hashed_vectors.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr("first(vector) AS vector"),
            F.expr("count(*) AS copies"),
            F.expr("min(vec_id) AS first"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    graph, components, recall = build_neighbour_graph(nodes, settings)
    links = graph.where(F.col("cosine") >= settings.threshold)
    duplicates = scratch_table(
        assign_cluster_representatives(nodes, components)
        .join(_count_links_per_node(nodes, links, components, settings), "node", "left")
        .selectExpr("digest", "leader", "copies - 1 + zeroifnull(linked) AS n_links")
    )
    return lookup_join(
        hashed_vectors.drop("vector"), duplicates, "digest", ["vec_id"]
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "nvl(leader, vec_id) AS component_id",
        "vec_id <=> nvl(leader, vec_id) AS kept",
        f"double({recall}) AS audited_recall",
    )


def _with_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Add a ``digest`` hash that is equal for identical vectors and null for invalid ones."""
    is_valid = """exists(embedding, x -> x != 0)
        AND forall(embedding, x -> nvl(abs(x) < double('infinity'), false))"""
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS vector",
        f"if({is_valid}, xxhash64(1, embedding) || '/' || xxhash64(2, embedding), NULL) AS digest",
    )


def build_neighbour_graph(
    nodes: DataFrame, settings: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float]:
    """Return the (``node``, ``other``) edges, the components of their links, and audited recall."""
    n_trees, depth = settings.forest_shape(nodes.count())
    sample = _sample_nodes(nodes, settings)
    graph = None
    for forest in range(settings.max_forests):
        trees = range(forest * n_trees, (forest + 1) * n_trees)
        leaves, oversized_leaves = _group_by_tree_leaf(
            nodes, sample["vector"], trees, depth, settings
        )
        seed_edges = _local_join(leaves, ceil(settings.neighbours / n_trees), settings)
        graph = run_nn_descent(
            nodes,
            _lists(graph.union(seed_edges) if graph else seed_edges, settings),
            settings,
        )
        graph, components = _complete_graph(nodes, graph, oversized_leaves, settings)
        recall = _audit_recall(nodes, graph, sample, settings)
        if recall >= settings.min_recall:
            return graph, components, recall
    raise RuntimeError(
        f"recall is only {recall:.3f} after {settings.max_forests} forests"
    )


def run_nn_descent(
    nodes: DataFrame, graph: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Refine the graph using neighbours of neighbours until an iteration finds no new link."""
    node_stats = _summarize_neighbour_lists(graph, settings)
    while True:
        groups = _build_neighbourhoods(nodes, graph, node_stats, settings)
        candidates = _local_join(groups, settings.neighbours, settings)
        graph = _lists(graph.union(candidates), settings)
        previous_stats = node_stats
        node_stats = _summarize_neighbour_lists(graph, settings)
        if _count_listed_links(node_stats) == _count_listed_links(previous_stats):
            return graph


def _group_by_tree_leaf(
    nodes: DataFrame,
    sample: pa.Array,
    trees: range,
    depth: int,
    settings: NNDescentConfig,
) -> tuple[DataFrame, DataFrame | None]:
    """Assign nodes to one ``group`` per tree leaf, splitting oversized leaves at random.

    Also return the oversized leaves unsplit for :func:`_complete_graph`, or None if there are none.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def leaf_codes_udf(vectors: pa.Array) -> pa.Array:
        return neighbours.compute_leaf_codes(vectors, sample, trees, depth)

    assignments = nodes.select(
        "*", F.posexplode(leaf_codes_udf("vector")).alias("tree", "code")
    ).withColumn(
        "leaf", F.xxhash64(F.col("tree") + trees.start, "code", F.size("vector"))
    )
    n_parts = F.ceil(F.count("*") / (4 * settings.leaf_size)).alias("parts")
    split_counts = scratch_table(
        assignments.groupBy("leaf").agg(n_parts).where("parts > 1")
    )
    assignments = lookup_join(assignments, split_counts, "leaf", ["node"])
    oversized_leaves = assignments.where("parts IS NOT NULL").selectExpr(
        "leaf AS group", "node"
    )
    groups = assignments.selectExpr(
        "xxhash64(leaf, pmod(xxhash64(leaf, digest), nvl(parts, 1))) AS group",
        "node",
        "copies",
        "vector",
        f"{_ANY} AS floor",
    )
    return groups, None if split_counts.isEmpty() else oversized_leaves


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with one endpoint as ``group``, the other as ``node``."""
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return graph.selectExpr(f"{both_directions} AS (group, node)", "cosine")


def _build_neighbourhoods(
    nodes: DataFrame, graph: DataFrame, node_stats: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Build one ``group`` per node from its nearest forward and reverse neighbours.

    Oversized neighbourhoods are truncated here and compared in full by :func:`_complete_graph`.
    """
    nearest_first = Window.partitionBy("group").orderBy(F.desc("cosine"), "node")
    members = scratch_table(
        _symmetrize_edges(graph)
        .withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= 2 * settings.max_neighbours)
        .select("group", "node")
        .distinct()
    )
    node_attributes = nodes.join(node_stats, "node").select(
        "node", "copies", "vector", "floor"
    )
    return salted_lookup_join(members, node_attributes, "node", ["group"])


def _local_join(
    members: DataFrame, nearest: int, settings: NNDescentConfig
) -> DataFrame:
    limits = {"threshold": settings.threshold, "max_links": settings.max_neighbours}
    compare = partial(neighbours.proposals, nearest=nearest, **limits)
    return repartition_and_sort(members, "group").mapInArrow(
        compare, neighbours.PROPOSAL_SCHEMA
    )


def _lists(candidates: DataFrame, settings: NNDescentConfig) -> DataFrame:
    """Keep each node's top-ranked and pinned candidates, with a higher rank limit for links."""
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    )
    is_link = F.col("cosine") >= settings.threshold
    max_rank = F.when(is_link, settings.max_neighbours).otherwise(settings.neighbours)
    return scratch_table(
        candidates.groupBy("node", "other", "copies")
        .agg(F.max("cosine").alias("cosine"), F.max("is_pinned").alias("is_pinned"))
        .withColumn("rank", rank)
        .where((F.col("rank") <= max_rank) | F.col("is_pinned"))
        .drop("rank")
    )


def _summarize_neighbour_lists(
    graph: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Return each node's ``links`` count and the similarity ``floor`` a candidate must exceed."""
    threshold = f"double({settings.threshold!r})"
    max_links = settings.max_neighbours
    return scratch_table(
        graph.groupBy("node")
        .agg(
            F.expr(f"least(count_if(cosine >= {threshold}), {max_links}) AS links"),
            F.expr(
                f"if(count(*) < {settings.neighbours}, {_ANY}, min(cosine)) AS worst"
            ),
        )
        .selectExpr(
            "node",
            "links",
            f"if(links = {max_links}, {_NONE}, least(worst, {threshold} - 1e-9)) AS floor",
        )
    )


def _count_listed_links(node_stats: DataFrame) -> int:
    return node_stats.selectExpr("zeroifnull(sum(links))").first()[0]


def _complete_graph(
    nodes: DataFrame,
    graph: DataFrame,
    oversized_leaves: DataFrame | None,
    settings: NNDescentConfig,
) -> tuple[DataFrame, DataFrame]:
    """Add missing links from oversized groups until stable, and return the graph and components.

    New links change the neighbourhoods, so NN-descent reruns after each update. The
    ``oversized_leaves`` do not change and are compared only once.
    """
    while True:
        links = graph.where(F.col("cosine") >= settings.threshold)
        components = connected_components(links.selectExpr("node AS a", "other AS b"))
        saturated_nodes = scratch_table(_find_saturated_nodes(graph, settings))
        groups = _get_oversized_neighbourhoods(
            graph, components, saturated_nodes, settings
        )
        groups = scratch_table(
            groups.union(oversized_leaves) if oversized_leaves else groups
        )
        if groups.isEmpty():
            return graph, components
        node_attributes = (
            nodes.join(components, "node", "left")
            .join(saturated_nodes.withColumn("is_crowded", F.lit(True)), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .fillna(False, "is_crowded")
        )
        candidates = _tiled_join(
            scratch_table(groups.join(node_attributes, "node")), settings
        )
        missing_links = scratch_table(
            candidates.join(links, ["node", "other"], "left_anti")
        )
        if missing_links.isEmpty():
            return graph, components
        graph = run_nn_descent(
            nodes, _lists(graph.union(missing_links), settings), settings
        )
        oversized_leaves = None


def _find_saturated_nodes(graph: DataFrame, settings: NNDescentConfig) -> DataFrame:
    """Return each ``node`` with at least ``max_neighbours`` links."""
    link_counts = (
        graph.where(F.col("cosine") >= settings.threshold).groupBy("node").count()
    )
    return link_counts.where(F.col("count") >= settings.max_neighbours).select("node")


def _get_oversized_neighbourhoods(
    graph: DataFrame,
    components: DataFrame,
    saturated_nodes: DataFrame,
    settings: NNDescentConfig,
) -> DataFrame:
    """Return all members of each neighbourhood too large for NN-descent, keyed by ``group``.

    Neighbourhoods in a component with saturated nodes overlap, so they are merged into one group.
    """
    saturated_components = (
        components.join(saturated_nodes, "node").select("component").distinct()
    )
    component_members = components.join(
        scratch_table(saturated_components), "component", "left_semi"
    )
    edges = _symmetrize_edges(graph)
    hubs = (
        edges.groupBy("group")
        .count()
        .where(F.col("count") > 2 * settings.max_neighbours)
    )
    group_mapping = scratch_table(
        component_members.withColumnRenamed("node", "group")
        .join(hubs, "group", "full")
        .selectExpr("group", "nvl(component, group) AS whole")
    )
    return (
        lookup_join(edges, group_mapping, "group", ["node"])
        .where("whole IS NOT NULL")
        .selectExpr("whole AS group", "node")
        .distinct()
    )


def _tiled_join(members: DataFrame, settings: NNDescentConfig) -> DataFrame:
    """Generate candidate links within each ``group``, using tiles to handle any group size.

    Only pairs within a group's largest saturated cluster are skipped: they are already connected,
    and :func:`_count_links_per_node` counts them.
    """
    largest_clusters = scratch_table(
        members.where("is_crowded")
        .groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.expr("max(struct(count, component)).component AS crowd"))
    )
    is_query = F.expr("NOT (is_crowded AND component <=> crowd)")
    members = lookup_join(members, largest_clusters, "group", ["node"]).withColumn(
        "asks", is_query
    )

    def propose_links(tile: pa.Table) -> pa.Table:
        return neighbours.propose_tile_links(
            tile, settings.threshold, settings.max_neighbours
        )

    return _compare_in_tiles(
        members, propose_links, neighbours.PROPOSAL_SCHEMA, "component", "is_crowded"
    )


def _sample_nodes(nodes: DataFrame, settings: NNDescentConfig) -> pa.RecordBatch:
    sample = nodes.orderBy(F.xxhash64("digest")).limit(settings.audit_size)
    sample = sample.select("node", "vector").toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.schema
    )


def _audit_recall(
    nodes: DataFrame,
    graph: DataFrame,
    sample: pa.RecordBatch,
    settings: NNDescentConfig,
) -> float:
    """Return the minimum of the recall on ``sample`` and on a sample of unsaturated nodes.

    Saturated nodes always have full recall, so a single pooled sample would mask other misses.
    """
    recall = _compute_recall(nodes, graph, sample, settings)
    saturated_nodes = _find_saturated_nodes(graph, settings)
    if saturated_nodes.isEmpty():
        return recall
    unsaturated_sample = _sample_nodes(
        nodes.join(saturated_nodes, "node", "left_anti"), settings
    )
    return min(recall, _compute_recall(nodes, graph, unsaturated_sample, settings))


def _compute_recall(
    nodes: DataFrame,
    graph: DataFrame,
    sample: pa.RecordBatch,
    settings: NNDescentConfig,
) -> float:
    """Return the fraction of the sample's true links found. Saturated lists count as complete."""
    max_links = settings.max_neighbours
    count_true_links = partial(
        neighbours.true_links, sample=sample, threshold=settings.threshold
    )
    links = graph.where(F.col("cosine") >= settings.threshold)
    return (
        nodes.select("node", "vector")
        .mapInArrow(count_true_links, "node BIGINT, true_links BIGINT")
        .groupBy("node")
        .agg(F.expr("sum(true_links) AS due"))
        .join(links.groupBy("node").count(), "node", "left")
        .withColumn(
            "due", F.expr(f"if(count >= {max_links}, least(due, {max_links}), due)")
        )
        .selectExpr("nvl(sum(least(zeroifnull(count), due)) / sum(due), 1D)")
        .first()[0]
    )


def _count_links_per_node(
    nodes: DataFrame, links: DataFrame, components: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Return ``linked`` for each node: the total row count of the other nodes it links to."""
    is_saturated = (F.count("*") >= settings.max_neighbours).alias("is_crowded")
    link_counts = scratch_table(
        links.groupBy("node").agg(F.sum("copies").alias("linked"), is_saturated)
    )
    unsaturated_counts = link_counts.where("NOT is_crowded").drop("is_crowded")
    if link_counts.where("is_crowded").isEmpty():
        return unsaturated_counts
    members = scratch_table(
        nodes.join(components, "node").join(link_counts, "node", "left")
    )
    members = members.withColumnsRenamed({"component": "group", "is_crowded": "asks"})

    def count_links(tile: pa.Table) -> pa.Table:
        return neighbours.count_tile_links(tile, settings.threshold)

    tile_counts = _compare_in_tiles(members, count_links, "node BIGINT, copies BIGINT")
    return unsaturated_counts.union(
        tile_counts.groupBy("node").agg(F.sum("copies").alias("linked"))
    )


def _compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    *columns: str,
) -> DataFrame:
    """Compare each query node (``asks`` is true) with its whole ``group``, one tile at a time."""
    grids = scratch_table(
        members.groupBy("group")
        .agg(
            F.expr(f"ceil(count_if(asks) / {TILE_ROWS}) AS n_rows"),
            F.expr(f"ceil(count(*) / {TILE_ROWS}) AS n_columns"),
        )
        .where("n_rows > 0")
    )
    grid_members = lookup_join(members, grids, "group", ["node"]).where(
        "n_rows IS NOT NULL"
    )

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_query: bool
    ) -> DataFrame:
        return df.selectExpr(
            "group",
            f"pmod(xxhash64(digest), n_{hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, n_{replicate_axis}s - 1)) AS {replicate_axis}",
            f"{is_query} AS asks",
            "node",
            "copies",
            "vector",
            *columns,
        )

    return (
        assign_tiles(grid_members.where("asks"), "row", "column", True)
        .unionByName(assign_tiles(grid_members, "column", "row", False))
        .groupBy("group", "row", "column")
        .applyInArrow(compare, schema)
    )
