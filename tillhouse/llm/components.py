"""Connected components of an edge list with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.steps import stored
from tillhouse.operators.graph import connected_components
from tillhouse.sources.scratch import scratch_scope

# Approximate number of edges a task merges at once, which takes under a second and about 100 MB.
LINKS_PER_TASK = 1_000_000


def _union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Attach each root to its smallest neighbour and compress paths until no edge connects two different trees."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["src"], batch["dst"]] for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        endpoints := np.sort(roots[endpoints], axis=0)[
            :, roots[endpoints[0]] != roots[endpoints[1]]
        ]
    ).size:
        np.minimum.at(roots, endpoints[1], endpoints[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"src": nodes, "dst": nodes[roots]})


def component_labels(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` with the smallest node ID in its connected component as its `label`.

    `edges` must be materialized, with `src` and `dst` columns and no self-loops. Each task first runs a local
    union-find that points every node at its local root. The distributed algorithm then merges those trees.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _union_find(buffer)
                buffer = []
        yield _union_find(buffer)

    with scratch_scope() as retain:
        components = connected_components(
            edges.mapInArrow(contract_edges, "src long, dst long")
        )
        return retain(
            stored(components.select("node", "component").toDF("node", "label"))
        )
