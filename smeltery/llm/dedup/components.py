"""Connected components for document graphs that consist mostly of small, dense clusters."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from smeltery.llm.common.tasks import Batches, Columns, map_batches, store
from smeltery.operators.graph import connected_components
from smeltery.sources.scratch import release_materialized

_LINKS_PER_TASK = 2**20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Each task first contracts its partition of the edges to star graphs, so the distributed
    algorithm needs few iterations to merge the partitions. Root nodes have no output row.
    """
    materialized_edges = store(edges)
    partitioned_edges = materialized_edges.repartition(
        materialized_edges.count() // _LINKS_PER_TASK + 1
    )
    roots = connected_components(
        map_batches(partitioned_edges, _contract_to_stars, "node long, root long")
    )
    release_materialized(materialized_edges)
    return roots


def _contract_to_stars(batches: Batches) -> Iterator[Columns]:
    edge_arrays = [np.stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield nodes, nodes[roots]
