"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cardwatch.operators.components import connected_components, label_components
from cardwatch.operators.skew import salted_join
from cardwatch.sources.folders import checkpointed


def spanning_forest_links(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links a-b over nodes 0 to n_nodes - 1 to a forest with the same connected components."""
    roots = label_components(a, b, n_nodes)
    children = np.flatnonzero(roots != np.arange(n_nodes))
    return roots[children], children


def with_component_minimum(
    nodes_df: DataFrame, node_col: str, value_col: str, links_df: DataFrame
) -> DataFrame:
    """Add a `minimum` column holding the smallest `value_col` in each node's connected component.

    Components are defined by the links (`a`, `b`) and include the node itself. Both inputs are read
    several times, so they should be checkpointed or persisted.
    """
    components_df = connected_components(links_df).withColumnRenamed("node", node_col)
    linked_df = checkpointed(
        nodes_df.groupBy(node_col)
        .agg(F.min(value_col).alias("own"))
        .join(components_df, node_col)
    )
    component_min_df = linked_df.groupBy("component").agg(F.min("own").alias("minimum"))
    node_min_df = salted_join(
        linked_df, component_min_df, "component", row_id=node_col
    ).select(node_col, "minimum")
    return nodes_df.join(node_min_df, node_col, "left").withColumn(
        "minimum", coalesce("minimum", value_col)
    )
