"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.joins import join_group_aggregates
from halfspace.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Union-find over the nodes processed by one task. The root of each tree is its smallest node."""

    MAX_NODES = 500_000

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    @property
    def is_full(self) -> bool:
        return len(self._parents) >= self.MAX_NODES

    def root(self, node: int) -> int:
        path = []
        while node in self._parents:
            path.append(node)
            node = self._parents[node]
        for path_node in path:
            self._parents[path_node] = node
        return node

    def join(self, node_a: int, node_b: int) -> None:
        min_root, max_root = sorted((self.root(node_a), self.root(node_b)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def drain(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, and reset the state."""
        nodes = list(self._parents)
        edges = {
            "node": pa.array(nodes, pa.int64()),
            "parent": pa.array(map(self.root, nodes), pa.int64()),
        }
        self._parents = {}
        return pa.record_batch(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node connected to another node, with the smallest node in its component as ``parent``.

    Input and output both use :data:`EDGE_SCHEMA`, so a result can be extended with more edges. Each
    iteration contracts the edges within a partition into stars and then applies pointer jumping, so
    even a chain converges in a logarithmic number of iterations. Every iteration is materialised.
    """
    while True:
        stars = materialize(
            edges.hint("rebalance", "node").mapInArrow(_contract_edges, EDGE_SCHEMA),
            "stars",
        )
        endpoints = stars.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        aggs = [
            F.min("parent").alias("lowest"),
            F.max("parent").alias("highest"),
            F.count("*").alias("group_rows"),
        ]
        nodes = materialize(endpoints.groupBy("node").agg(*aggs), "components")
        if not nodes.filter(F.col("lowest") != F.col("highest")).count():
            return nodes.select("node", F.col("lowest").alias("parent"))
        parents = nodes.select(F.col("node").alias("parent"), "lowest", "group_rows")
        edges = join_group_aggregates(
            stars, parents, "parent", spread_by="node"
        ).select("node", F.col("lowest").alias("parent"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        for node, parent in zip(
            batch["node"].to_numpy().tolist(), batch["parent"].to_numpy().tolist()
        ):
            union_find.join(node, parent)
        if union_find.is_full:
            yield union_find.drain()
    yield union_find.drain()
