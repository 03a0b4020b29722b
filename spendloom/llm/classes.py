"""Label each near-duplicate cluster with its first member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup_join
from spendloom.storage.scratch import scratch_table


def assign_cluster_representatives(
    nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return nodes with a link or multiple ``copies``, adding their representative as ``leader``.

    The representative is the minimum ``first`` in the node's connected component, or the node's
    own ``first`` if it is not in ``components``.
    """
    duplicate_nodes = nodes.join(components, "node", "left").where(
        "component IS NOT NULL OR copies > 1"
    )
    representatives = scratch_table(
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    labelled_nodes = lookup_join(
        duplicate_nodes, representatives, "component", ["node"]
    )
    return labelled_nodes.withColumn("leader", F.coalesce("leader", "first"))
