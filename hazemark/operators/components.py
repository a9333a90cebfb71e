"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from hazemark.operators.joins import join_lookup
from hazemark.session import materialize

# Maximum number of edges that a task holds in memory.
MAX_EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame,
    partitions: int | None = None,
    links_at_once: int = MAX_EDGES_PER_BATCH,
) -> DataFrame:
    """Label each `node` in the undirected `edges` (bigint `a`, `b`) with a representative node of its `component`.

    In each iteration, every task merges the nodes connected by its own range of edges. A node seen by several
    tasks yields edges between their merged nodes, and those edges form the next iteration's graph. Representatives
    are chosen in a new pseudo-random order each time, which shrinks even a long chain geometrically
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The final iteration
    runs once at most `links_at_once` edges remain.
    """
    mappings = []
    for seed in count():
        edges = materialize(edges.distinct(), "links")
        contract = partial(_contract_edges, seed=seed, links_at_once=links_at_once)
        if edges.count() <= links_at_once:
            final_mapping = edges.coalesce(1).mapInPandas(
                contract, "node bigint, component bigint"
            )
            mappings.append(materialize(final_mapping, "renaming"))
            break
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) as (a, b)")
        partitioned_edges = symmetric_edges.repartitionByRange(
            *([partitions] if partitions else []), "a", "b"
        )
        contracted_df = materialize(
            partitioned_edges.sortWithinPartitions("a", "b").mapInPandas(
                contract, "node bigint, merged_into bigint"
            ),
            "contracted",
        )
        mapping = materialize(
            contracted_df.groupBy("node").agg(F.min("merged_into").alias("component")),
            "renaming",
        )
        mappings.append(mapping)
        edges = contracted_df.join(mapping.hint("merge"), "node").where(
            "merged_into != component"
        )
        edges = edges.selectExpr("merged_into as a", "component as b")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node as component", "component as final")
        labels = materialize(
            join_lookup(
                mapping, final_labels, ["component"], ["node"], "left"
            ).selectExpr("node", "coalesce(final, component) as component"),
            "labels",
        )
    return labels


def add_component_stats(
    nodes: DataFrame, edges: DataFrame, weight: Column
) -> DataFrame:
    """Add the component's `lowest_node` and `total_weight` to each `node`, including isolated nodes."""
    labelled_nodes = materialize(
        nodes.join(
            connected_components(edges).hint("merge"), "node", "left"
        ).withColumn("component", coalesce("component", "node")),
        "components",
    )
    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("lowest_node"), F.sum(weight).alias("total_weight")
    )
    return join_lookup(labelled_nodes, component_stats, ["component"], ["node"]).drop(
        "component"
    )


def find_local_components(edges: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return one (node, component representative) row per node of an in-memory edge array of shape (n, 2)."""
    nodes = np.unique(edges)
    nodes = nodes[
        np.argsort(pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)))
    ]
    a, b = pd.Index(nodes).get_indexer(edges.ravel()).reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return np.column_stack([nodes, nodes[root]])


def _contract_edges(
    batches: Iterator[pd.DataFrame], seed: int, links_at_once: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        if buffer and sum(map(len, buffer)) + len(batch) > links_at_once:
            yield pd.DataFrame(find_local_components(np.concatenate(buffer), seed))
            buffer = []
        buffer.append(batch[["a", "b"]].to_numpy())
    if buffer:
        yield pd.DataFrame(find_local_components(np.concatenate(buffer), seed))
