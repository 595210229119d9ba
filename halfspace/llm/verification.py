"""Verification of near-duplicate candidates, one tile of documents at a time.

Documents are assigned to tiles. Those flagged ``held`` form the build side, which stays in memory while
the tile is processed. Those flagged ``asks`` form the probe side and are compared with the build side.
Candidate pairs never leave the task, which emits only the edges needed to connect the matches it found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.components import EDGE_SCHEMA, UnionFind
from halfspace.llm.joins import materialize_join_side
from halfspace.llm.minhash import SIGNATURE_TYPE, MinHash


def verify_candidate_pairs(
    assignments: DataFrame, documents: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges that connect the components of verified near-duplicate documents.

    ``assignments`` has ``tile``, ``band``, ``held``, ``asks``, ``component`` and ``node``; ``documents``
    has the ``text`` and ``signature`` of each node. A pair that also collides before the tile's
    ``band`` is skipped, because the earlier band handles it.
    """
    joined = documents.join(materialize_join_side(assignments, "seats"), "node")
    projected = joined.select(
        "tile",
        "band",
        "held",
        "asks",
        "component",
        "signature",
        F.col("text").cast("binary"),
    )
    sorted_by_tile = projected.repartition("tile").sortWithinPartitions(
        "tile", F.desc("held")
    )
    return sorted_by_tile.mapInArrow(partial(_verify_tiles, method), EDGE_SCHEMA)


@dataclass
class _TileAssignment:
    tile: int
    band: int
    held: bool
    asks: bool
    component: int
    signature: bytes
    text: bytes
    known_shingles: np.ndarray | None = None

    def shingles(self, method: MinHash) -> np.ndarray:
        if self.known_shingles is None:
            self.known_shingles = method.shingles(self.text)
        return self.known_shingles


def _verify_tiles(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    docs = (
        _TileAssignment(*(value.as_py() for value in row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    union_find = UnionFind()
    for _, tile_docs in groupby(docs, attrgetter("tile")):
        build_docs = []
        for doc in tile_docs:
            if not doc.held:
                tile_docs = chain([doc], tile_docs)
                break
            build_docs.append(doc)
        if build_docs:
            _union_similar_documents(method, build_docs, tile_docs, union_find)
        if union_find.is_full:
            yield union_find.drain()
    yield union_find.drain()


def _union_similar_documents(
    method: MinHash,
    build_docs: list[_TileAssignment],
    streamed_docs: Iterator[_TileAssignment],
    union_find: UnionFind,
) -> None:
    signatures = np.stack(
        [np.frombuffer(doc.signature, SIGNATURE_TYPE) for doc in build_docs]
    )
    roots = np.array([union_find.root(doc.component) for doc in build_docs])
    for index, doc in enumerate(chain(build_docs, streamed_docs)):
        if not doc.asks:
            continue
        signature = np.frombuffer(doc.signature, SIGNATURE_TYPE)
        root = union_find.root(doc.component)
        candidates = method.survivors(
            signature, signatures, np.flatnonzero(roots[:index] != root)
        )
        if doc.band and len(candidates):
            candidates = candidates[
                ~method.collide_before(doc.band, signature, signatures[candidates])
            ]
        for candidate in candidates.tolist():
            other_root = int(roots[candidate])
            if other_root != root and method.are_linked(
                doc.shingles(method), build_docs[candidate].shingles(method)
            ):
                union_find.join(root, other_root)
                roots[roots == max(root, other_root)] = min(root, other_root)
                root = min(root, other_root)
