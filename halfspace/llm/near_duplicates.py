"""Near-duplicate document detection using MinHash LSH with Bayesian pruning and exact verification.

Only edges between different connected components can change the result, so most pairs are never compared:

1. Documents with identical shingle sets are deduplicated.
2. Each member of an LSH bucket is compared with one pivot and, if too many pairs remain, with a few
   random members. These linear passes connect a duplicate cluster of any size.
3. In buckets that still span multiple components, every cross-component pair is compared, in tiles
   of bounded size. No bucket is capped and no candidate is dropped.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.functions.numeric import quoted
from halfspace.llm.batches import text_or_empty, with_arrow_columns
from halfspace.llm.components import connected_components
from halfspace.llm.joins import join_group_aggregates, materialize_join_side
from halfspace.llm.minhash import N_HASHES, SIGNATURE_TYPE, SKETCH_SCHEMA, MinHash
from halfspace.llm.tiles import UnresolvedPairs, assign_pivot_tiles
from halfspace.llm.verification import verify_candidate_pairs
from halfspace.sources.scratch import materialize

# Above this many unresolved pairs, run random sampling passes first, as long as each pass halves the count.
_MANY_PAIRS = 30_000_000


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    A document is kept if it has the smallest id in its component. Null texts and texts without words
    match nothing; long texts are not truncated. Rows that share an id are treated as versions of one
    document and share a component. Rows with a null id are kept and have no component. Other columns
    are ignored. ``block_bytes`` limits the text a task holds in memory and does not affect the result.
    """
    texts = docs.select(
        F.col(quoted(id_col)).cast("bigint").alias("node"),
        text_or_empty(text_col).alias("text"),
    )
    sketches = materialize(_add_sketches(texts, minhash).drop("text"), "sketches")
    components = _find_duplicate_components(
        texts,
        sketches.filter("node IS NOT NULL AND n_shingles > 0"),
        minhash,
        block_bytes,
    )
    component_id = F.coalesce("parent", "node")
    return sketches.join(components, "node", "left").select(
        F.col("node").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all their columns.

    Rows sharing a kept id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    doc_id = F.col(quoted(id_col))
    decisions = find_near_duplicates(docs, minhash, id_col, text_col).filter(
        doc_id.isNotNull()
    )
    id_counts = decisions.groupBy(doc_id, "kept").agg(F.count("*").alias("n_rows"))
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR n_rows > 1"), "duplicates"
    )
    unique_docs = docs.join(
        materialize_join_side(duplicate_ids.select(doc_id), "duplicate-ids"),
        id_col,
        "anti",
    )
    repeated_id_docs = docs.join(
        materialize_join_side(
            duplicate_ids.filter("kept").select(doc_id), "repeated-ids"
        ),
        id_col,
        "semi",
    )
    columns = [quoted(name) for name in docs.columns]
    deduplicated = repeated_id_docs.groupBy(doc_id.alias("id")).agg(
        F.min_by(F.struct(*columns), text_or_empty(text_col)).alias("row")
    )
    return unique_docs.select(*columns).union(deduplicated.select("row.*"))


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    agg_exprs = [F.min("node").alias("parent"), F.count("*").alias("group_rows")]
    shingle_sets = materialize(
        sketches.groupBy("digest", "signature").agg(*agg_exprs), "shingle-sets"
    )
    exact_duplicates = join_group_aggregates(
        sketches,
        shingle_sets.filter("group_rows > 1").drop("signature"),
        "digest",
        spread_by="node",
    )
    members = _find_candidate_buckets(
        shingle_sets.withColumnRenamed("parent", "node"), minhash
    )

    candidate_texts = texts.join(
        materialize_join_side(members.select("node").distinct(), "candidate-ids"),
        "node",
        "semi",
    )
    size_bytes = F.octet_length("text") + F.octet_length("signature")
    candidates = materialize(
        _add_sketches(candidate_texts.distinct(), minhash).withColumn(
            "size", size_bytes
        ),
        "candidates",
    )

    def merge_verified_pairs(
        components: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        return connected_components(
            components.union(verify_candidate_pairs(assignments, candidates, minhash))
        )

    components = merge_verified_pairs(
        exact_duplicates.select("node", "parent"), assign_pivot_tiles(members)
    )
    unresolved = UnresolvedPairs.among(
        members.filter("node != pivot"), components, candidates
    )
    previous_count = math.inf
    while _MANY_PAIRS < unresolved.count <= previous_count / 2:
        components = merge_verified_pairs(
            components, unresolved.sample_seats(block_bytes)
        )
        unresolved, previous_count = (
            UnresolvedPairs.among(unresolved.by_bucket, components, candidates),
            unresolved.count,
        )
    return (
        merge_verified_pairs(components, unresolved.all_seats(block_bytes))
        if unresolved.count
        else components
    )


def _add_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    return with_arrow_columns(texts, F.col("text"), minhash.sketch, SKETCH_SCHEMA)


def _find_candidate_buckets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes, using the smallest node as ``pivot``.

    The low bits of the bucket key store the band index.
    """
    band = F.col("band")
    band_bytes = minhash.rows_per_band * SIGNATURE_TYPE.itemsize
    band_hash = F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
    banded = shingle_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.n_bands - 1)))
    )
    postings = banded.select(
        (band_hash.bitwiseAND(-N_HASHES) + band).alias("bucket"), "node"
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("group_rows")
    )
    return materialize(
        join_group_aggregates(
            postings, buckets.filter("group_rows > 1"), "bucket", spread_by="node"
        ),
        "buckets",
    )
