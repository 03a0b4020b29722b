"""Near-duplicate detection with MinHash LSH: banding, star-graph candidates and exact verification.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that match on a
signature band share a bucket, and each bucket generates only a star of candidate pairs: its most
central member paired with each of the others. The comparison count is thus linear in bucket size.

A star can miss an edge between two of its leaves. Buckets whose leaves still span multiple
components therefore get an exact similarity join, so any two nodes in a bucket end up connected,
compared, or provably below the similarity threshold.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.batches import map_texts, text_bytes
from spendloom.llm.classes import assign_cluster_representatives
from spendloom.llm.columns import (
    DOCUMENT_KEY,
    pack_columns,
    document_key,
    expand_struct,
)
from spendloom.llm.shingles import build_probe_orders, shingle_lists, sketches
from spendloom.operators.components import connected_components
from spendloom.operators.joins import (
    lookup_join,
    fits_broadcast,
    join_all_matches,
    salted_lookup_join,
)
from spendloom.storage.scratch import scratch_table, stored_result


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the defaults, a pair exactly at the threshold shares no bucket with probability 2e-6.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5

    def reaches(
        self, overlap: Column | str, size: Column | str, other_size: Column | str
    ) -> Column:
        """Check whether two sets with the given overlap and sizes meet the Jaccard threshold."""
        overlap, size, other_size = (
            (F.col(column) if isinstance(column, str) else column).cast("long")
            for column in (overlap, size, other_size)
        )
        percent = self.similarity_percent
        return (100 + percent) * overlap >= percent * (size + other_size)


def find_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Documents are linked if their full shingle sets meet the similarity threshold. The result has
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether that id is the row's own).

    A null or wordless text has no shingles and matches nothing; long texts are not truncated. The
    threshold is inclusive. Rows with duplicate ids are evaluated on their own texts. A row with a
    null id is kept only if its cluster has no other id. Empty input returns an empty result.
    """
    return _assign_clusters(documents, settings).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` cluster.

    The row with the smallest id is kept. Ties are broken by text hash, then by full-row hash.
    """
    duplicate_keys = scratch_table(
        _assign_clusters(documents, settings)
        .groupBy(
            *DOCUMENT_KEY,
            F.expr("doc = leader.doc AND variant = leader.variant AS leads"),
        )
        .count()
        .where("NOT leads OR count > 1")
    )
    keyed_rows = documents.select(pack_columns(documents, ()), *document_key())
    unique_rows = _join_on_document_key(keyed_rows, duplicate_keys, "left_anti").select(
        "row.*"
    )
    tied_leaders = duplicate_keys.where("leads")
    if tied_leaders.isEmpty():
        return unique_rows
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_rows.union(
        _join_on_document_key(keyed_rows, tied_leaders)
        .groupBy(*DOCUMENT_KEY)
        .agg(min_hash_row)
        .select("row.*")
    )


def _join_on_document_key(
    df: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the document key, broadcasting the stored lookup if small to avoid shuffling texts."""
    right = F.broadcast(lookup) if fits_broadcast(lookup) else lookup
    return df.join(right, list(DOCUMENT_KEY), how)


@stored_result
def _assign_clusters(documents: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each row's id, key, ``n_shingles`` and cluster representative (``leader``)."""

    def build_sketch_fn():
        probes = build_probe_orders(settings.bands * settings.rows_per_band)
        return partial(
            sketches, size=settings.shingle_words, bands=settings.bands, probes=probes
        )

    sketch_schema = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    sketch = expand_struct(map_texts(build_sketch_fn, sketch_schema, text_bytes()))
    document_sketches = scratch_table(
        documents.select("doc_id", *document_key(), sketch)
    )
    document_ref = F.struct(*DOCUMENT_KEY, "doc_id")
    # The table is materialised once, so the generated node ids stay stable.
    nodes = scratch_table(
        document_sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(document_ref).alias("first"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    leaders = assign_cluster_representatives(
        nodes, _find_duplicate_components(documents, nodes, settings)
    )
    leaders = scratch_table(leaders.select("digest", "leader"))
    return lookup_join(
        document_sketches.drop("buckets"), leaders, "digest", DOCUMENT_KEY
    ).withColumn("leader", F.coalesce("leader", document_ref))


def _find_duplicate_components(
    documents: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for nodes with at least one near duplicate."""
    members = _get_shared_bucket_members(nodes)
    shingle_sets = _compute_node_shingles(
        documents, nodes.join(members, "node", "left_semi"), settings
    )
    centre_sql = (
        "max_by(struct(node, n_shingles), struct(agreements, -n_shingles, -node))"
    )
    centres = members.groupBy("bucket").agg(F.expr(f"{centre_sql} AS centre"))
    members_with_centre = salted_lookup_join(members, centres, "bucket", ["node"])
    leaves = scratch_table(members_with_centre.where("node != centre.node"))
    size_columns = ("n_shingles", "centre.n_shingles")
    star_candidates = leaves.where(
        settings.reaches(F.least(*size_columns), *size_columns)
    )
    components = connected_components(
        _verify_candidate_pairs(
            star_candidates.selectExpr("centre.node AS a", "node AS b"),
            shingle_sets,
            settings,
        )
    )
    unresolved_sets = shingle_sets.join(
        _find_cross_component_leaves(leaves, components), "node"
    )
    missed_edges = _verify_candidate_pairs(
        _find_prefix_filter_candidates(scratch_table(unresolved_sets), settings),
        shingle_sets,
        settings,
    )
    if missed_edges.isEmpty():
        return components
    merged_components = connected_components(
        missed_edges.selectExpr("component_a AS a", "component_b AS b")
    )
    component_mapping = merged_components.selectExpr(
        "node AS component", "component AS merged"
    )
    return (
        lookup_join(components, component_mapping, "component", ["node"])
        .selectExpr("node", "nvl(merged, component) AS component")
        .union(merged_components)
        .distinct()
    )


@stored_result
def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets. ``agreements`` counts a node's collisions in all bands."""
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = scratch_table(
        node_buckets.groupBy("bucket").count().where("count > 1")
    )
    n_collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    return (
        salted_lookup_join(
            node_buckets, shared_buckets, "bucket", ["node"], counts=shared_buckets
        )
        .where("count IS NOT NULL")
        .select("bucket", "node", "n_shingles", n_collisions.alias("agreements"))
    )


def _compute_node_shingles(
    documents: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Materialise full ``shingles`` for these nodes only, since the sets are larger than the texts."""
    shingle_fn = partial(shingle_lists, size=settings.shingle_words)
    node_keys = scratch_table(nodes.select("node", "first.doc", "first.variant"))
    return scratch_table(
        _join_on_document_key(documents.select(*document_key(), "text"), node_keys)
        .dropDuplicates(["node"])
        .select(
            "node",
            map_texts(lambda: shingle_fn, "ARRAY<BIGINT>", text_bytes()).alias(
                "shingles"
            ),
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the distinct rows whose nodes ``a`` and ``b`` meet the threshold on their full sets."""
    pairs_with_sets = pairs = scratch_table(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    for side in "ba":
        side_sets = shingle_sets.selectExpr(f"node AS {side}", f"shingles AS of_{side}")
        pairs_with_sets = salted_lookup_join(
            pairs_with_sets,
            side_sets,
            side,
            ["a", "b"],
            counts=pairs.groupBy(side).count(),
        )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    verified_pairs = pairs_with_sets.where(
        settings.reaches(overlap, F.size("of_a"), F.size("of_b"))
    )
    return scratch_table(verified_pairs.select(*pairs.columns))


def _find_cross_component_leaves(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for leaves sharing a bucket with another component's leaf."""
    leaf_components = leaves.join(components, "node", "left").selectExpr(
        "bucket", "node", "nvl(component, node) AS component"
    )
    cross_component_buckets = scratch_table(
        _find_duplicate_keys(leaf_components, "bucket").where("crosses")
    )
    unresolved_leaves = lookup_join(
        leaf_components, cross_component_buckets, "bucket", ["node"]
    ).where("crosses")
    return unresolved_leaves.select("node", "component").distinct()


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row ``count`` and whether each ``crosses`` components."""
    return (
        df.groupBy(key)
        .agg(
            F.expr("count(*) AS count"),
            F.expr("min(component) < max(component) AS crosses"),
        )
        .where("count > 1")
    )


def _find_prefix_filter_candidates(
    shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return all cross-component node pairs that could meet the similarity threshold.

    Uses the exact prefix and positional filters of Xiao et al. (2008). With each set sorted from
    rarest to most frequent shingle, the overlap of two sets is bounded by either one's suffix
    length (``remains``) from their first shared shingle. This prunes documents that only quote the
    same passage. Members of a shingle's largest component are never paired with each other.
    """
    postings = shingle_sets.selectExpr(
        "node",
        "component",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    shared_shingles = scratch_table(_find_duplicate_keys(postings, "shingle"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = scratch_table(
        salted_lookup_join(
            postings, shared_shingles, "shingle", ["node"], counts=shared_shingles
        )
        .where("crosses")
        .withColumn("remains", F.row_number().over(frequency_window))
        .where(settings.reaches("remains", "remains", "n_shingles"))
        .drop("count", "crosses")
    )
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(F.expr("count(*) AS holders"), F.expr("min(n_shingles) AS smallest"))
        .groupBy("shingle")
        .agg(
            F.expr("max_by(component, struct(holders, component)) AS largest"),
            F.expr("min(smallest) AS smallest"),
        )
    )
    probe_prefixes = scratch_table(
        salted_lookup_join(prefixes, shingle_stats, "shingle", ["node"])
        .where("component != largest")
        .where(settings.reaches("remains", "n_shingles", "smallest"))
        .selectExpr("shingle", "struct(node, component, n_shingles, remains) AS other")
    )
    max_overlap = F.least("remains", "other.remains")
    return (
        join_all_matches(probe_prefixes, prefixes, "shingle", ["node"])
        .where("component != other.component")
        .where(settings.reaches(max_overlap, "n_shingles", "other.n_shingles"))
        .selectExpr(
            "other.node AS a",
            "other.component AS component_a",
            "node AS b",
            "component AS component_b",
        )
    )
