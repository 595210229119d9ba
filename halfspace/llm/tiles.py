"""Assign MinHash bucket members to tiles, co-locating candidate pairs without enumerating them.

See :mod:`halfspace.llm.verification` for the definition of a tile assignment.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.functions.numeric import clip
from halfspace.llm.joins import (
    join_group_aggregates,
    materialize_join_side,
    shuffle_partitions,
)
from halfspace.llm.minhash import N_HASHES
from halfspace.sources.scratch import materialize

_SMALL_BLOCK_FRACTION = 1 / 16


def assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each member-pivot pair to one tile. Pivots are salted to spread large buckets across all tasks."""
    pairs = members.filter("node != pivot").select("pivot", "node")
    tile = F.xxhash64(
        "pivot", F.pmod(F.xxhash64("node"), shuffle_partitions(members.sparkSession))
    )
    assignments = pairs.withColumn("tile", tile).selectExpr(
        "tile", "stack(2, pivot, true, node, false) AS (node, held)"
    )
    return assignments.distinct().selectExpr(
        "*", "NOT held AS asks", "0 AS band", "node AS component"
    )


@dataclass(frozen=True)
class UnresolvedPairs:
    """Candidate pairs that share a bucket but are not yet in the same component.

    A bucket's largest component is its *major* part and needs no internal comparisons; the rest is
    *minor*. A duplicate cluster is the major part of a bucket in nearly every band. Buckets are therefore
    grouped by *anchor*, the smallest node in their major part, for the major-minor comparisons, so the
    cluster's texts are shuffled a few times instead of once per band.

    Attributes:
        by_bucket: The members of each bucket that spans multiple components.
        by_anchor: The same nodes, deduplicated per anchor.
        count: The estimated number of comparisons that :meth:`all_seats` produces.
    """

    by_bucket: DataFrame
    by_anchor: DataFrame
    count: float

    @classmethod
    def among(
        cls, members: DataFrame, components: DataFrame, documents: DataFrame
    ) -> Self:
        """Build from (``bucket``, ``node``) rows, the current components and each node's ``size`` in bytes."""
        sizes = documents.groupBy("node").agg(F.sum("size").alias("size"))
        nodes = sizes.join(components, "node", "left").selectExpr(
            "node", "size", "coalesce(parent, node) AS component"
        )
        bucket_nodes = members.select("bucket", "node").join(
            materialize_join_side(nodes, "nodes"), "node"
        )
        component_stats = bucket_nodes.groupBy("bucket", "component").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("n_rows"),
            F.min("node").alias("anchor"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max(F.struct("size", "component", "anchor", "n_rows")).alias("major"),
            F.sum("size").alias("bucket_bytes"),
            F.sum("n_rows").alias("bucket_rows"),
            F.sum("n_rows").alias("group_rows"),
            F.count("*").alias("n_parts"),
        )
        unresolved_members = join_group_aggregates(
            bucket_nodes, bucket_stats.filter("n_parts > 1"), "bucket", spread_by="node"
        ).selectExpr(
            *bucket_nodes.columns,
            "n_parts",
            "major.anchor",
            "component != major.component AS is_minor",
            "bucket_bytes - major.size AS minor_bytes",
            "bucket_rows - major.n_rows AS minor_rows",
        )
        by_bucket = materialize(unresolved_members, "open-buckets")

        anchor_members = by_bucket.select(
            "anchor", "node", "component", "size", "is_minor"
        ).distinct()
        anchor_stats = anchor_members.groupBy("anchor").agg(
            F.expr("sum(size) FILTER (WHERE is_minor) AS minor_bytes"),
            F.expr("sum(size) FILTER (WHERE NOT is_minor) AS major_bytes"),
            F.expr("count_if(NOT is_minor) AS major_rows"),
            F.count("*").alias("group_rows"),
        )
        by_anchor = materialize(
            join_group_aggregates(
                anchor_members, anchor_stats, "anchor", spread_by="node"
            ),
            "open-anchors",
        )
        pair_counts = by_bucket.filter("is_minor").selectExpr(
            "(minor_rows - 1) / 2 AS partners"
        )
        pair_counts = pair_counts.union(
            by_anchor.filter("is_minor").select("major_rows")
        )
        return cls(
            by_bucket, by_anchor, pair_counts.agg(F.sum("partners")).first()[0] or 0
        )

    def all_seats(self, block_bytes: int) -> DataFrame:
        """Return tile assignments covering every unresolved pair, both minor-minor and minor-major."""
        return self._minor_with_minor(block_bytes).union(
            self._minor_with_major(block_bytes)
        )

    def sample_seats(self, block_bytes: int) -> DataFrame:
        """Assign each minor node to a tile with a small random block of minor nodes and one of major nodes."""
        small_block_bytes = block_bytes * _SMALL_BLOCK_FRACTION
        is_minor = F.col("is_minor")
        n_minor_blocks = F.ceil(F.col("minor_bytes") / small_block_bytes)
        n_major_blocks = F.ceil(F.col("major_bytes") / small_block_bytes)
        node_hash = F.xxhash64("node", "anchor", F.lit(self.count))
        sampled = self.by_anchor.filter(
            is_minor | (F.pmod(node_hash, n_major_blocks) == 0)
        )
        blocks = sampled.withColumn(
            "block", F.explode(_target_blocks(is_minor, node_hash, n_minor_blocks))
        )
        return _build_tile_assignments(
            blocks, F.xxhash64("anchor", "block"), held=is_minor, asks=F.lit(True)
        )

    def _minor_with_minor(self, block_bytes: int) -> DataFrame:
        n_blocks = F.ceil(F.col("minor_bytes") / block_bytes)
        own_block = F.col("own")
        other_block = F.col("other")
        minor_nodes = self.by_bucket.filter("is_minor AND n_parts > 2")
        blocks = minor_nodes.withColumn("own", F.pmod(F.xxhash64("node"), n_blocks))
        block_pairs = blocks.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        tile = F.xxhash64(
            "bucket",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        )
        return _build_tile_assignments(
            block_pairs,
            tile,
            held=own_block <= other_block,
            asks=own_block >= other_block,
            band=F.pmod("bucket", N_HASHES),
        )

    def _minor_with_major(self, block_bytes: int) -> DataFrame:
        is_minor = F.col("is_minor")
        node_hash = F.xxhash64("node")
        # A small minor part is cheap to replicate, so the major part can be split into smaller blocks.
        major_block_bytes = clip(
            F.col("minor_bytes"), block_bytes * _SMALL_BLOCK_FRACTION, block_bytes
        )
        n_minor_blocks = F.ceil(F.col("minor_bytes") / block_bytes)
        n_major_blocks = F.ceil(F.col("major_bytes") / major_block_bytes)
        block_pairs = self.by_anchor.withColumn(
            "minor_block",
            F.explode(_target_blocks(is_minor, node_hash, n_minor_blocks)),
        )
        block_pairs = block_pairs.withColumn(
            "major_block",
            F.explode(_target_blocks(~is_minor, node_hash, n_major_blocks)),
        )
        return _build_tile_assignments(
            block_pairs,
            F.xxhash64("anchor", "minor_block", "major_block"),
            held=is_minor,
            asks=~is_minor,
        )


def _target_blocks(
    is_partitioned_side: Column, node_hash: Column, n_blocks: Column
) -> Column:
    return F.when(is_partitioned_side, F.array(F.pmod(node_hash, n_blocks))).otherwise(
        F.sequence(F.lit(0), n_blocks - 1)
    )


def _build_tile_assignments(
    df: DataFrame, tile: Column, held: Column, asks: Column, band: Column | int = 0
) -> DataFrame:
    assignment_cols = {
        "tile": tile,
        "band": F.lit(band).cast("int"),
        "held": held,
        "asks": asks,
    }
    return df.withColumns(assignment_cols).select(*assignment_cols, "component", "node")
