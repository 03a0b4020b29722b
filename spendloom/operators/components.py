"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import fits_broadcast, salted_lookup_join
from spendloom.storage.scratch import scratch_table, stored_result


@stored_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by an edge ``(a, b)``.

    A component's ID is one of its nodes. Each iteration maps every node to the lowest-hash node
    among itself and its neighbours. This shrinks the graph by a constant factor regardless of
    topology, so even a long chain needs only O(log n) iterations. That node is selected with
    map-side partial aggregation, and joins are salted to handle skew from high-degree nodes and
    large components. The result is materialised as a table.
    """
    # Write each iteration to a table. A checkpoint would inherit the product of its joins' size
    # estimates, and after a dozen iterations the planner would take minutes just to multiply them.
    edges = scratch_table(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(scratch_table(_assign_leaders(edges, seed=len(mappings))))
        edges = scratch_table(
            _normalize_edges(_relabel_nodes(edges, mappings[-1], "a", "b"))
        )
    components = mappings.pop()
    while len(mappings) > 1:
        components = scratch_table(
            _relabel_nodes(mappings.pop(), components, "component")
        )
    return (
        _relabel_nodes(mappings[0], components, "component") if mappings else components
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the lowest-hash node among itself and its neighbours."""
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS priority, {endpoint} AS node)"
        for endpoint in "ab"
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"least({a}, {b}) AS leader")
        .groupBy("node")
        .agg(F.expr("min(leader).node AS component"))
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *node_cols: str) -> DataFrame:
    """Replace the nodes in ``node_cols`` with their components from ``mapping``.

    Unmapped nodes are left unchanged. The rows of ``df`` must be distinct.
    """
    columns = df.columns
    can_broadcast = fits_broadcast(mapping)
    for column in node_cols:
        lookup = mapping.selectExpr(f"node AS {column}", f"component AS _new_{column}")
        if can_broadcast:
            df = df.join(F.broadcast(lookup), column, "left")
        else:
            df = salted_lookup_join(df, lookup, column, distinct_by=columns)
    return df.selectExpr(
        *(
            f"nvl(_new_{name}, {name}) AS {name}" if name in node_cols else name
            for name in columns
        )
    )
