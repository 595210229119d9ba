"""I-Match document fingerprints with lexicon randomisation, using only built-in Spark functions.

Very common terms carry little information and very rare ones are often noise, so only terms within an
inverse document frequency (IDF) range are used (Chowdhury et al., 2002). A document's sorted terms are
hashed once for each of several random lexicon subsets, so an edit leaves some hashes unchanged
(Kolcz, Chowdhury and Alspector, 2004). Subset sizes decrease geometrically so that, for a document of
any length, some subsets contain only a few of its terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.frames import MAX_BROADCAST_BYTES, lookup_join
from halfspace.functions.numeric import array_literal, quoted
from halfspace.llm.batches import text_or_empty
from halfspace.llm.joins import is_broadcastable
from halfspace.sources.scratch import materialize

# Fraction of the lexicon in each subset, from 1 down to about 0.001.
SUBSET_FRACTIONS = tuple(2 ** (-index / 3) for index in range(32))

# Each IN-list value adds about 1 KB to the query plan, so cap the list at the broadcast size limit.
MAX_LISTED_TERMS = MAX_BROADCAST_BYTES // 1024

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def fit_lexicon(
    docs: DataFrame, text_col: str = "text", min_idf: float = 2.5, max_idf: float = 8.0
) -> DataFrame:
    """Return the ``term`` hash and ``idf`` of each term in the IDF range that occurs in at least two documents.

    A term is a lower-cased sequence of letters and digits. Its ``idf`` is ``ln(N / document frequency)``,
    computed over all rows, including duplicate and empty ones. Regardless of corpus size, the lexicon
    has at most ``exp(max_idf)`` times as many terms as the average document.
    """
    require(min_idf <= max_idf, "the band of inverse document frequencies is empty")
    terms = docs.select(F.explode_outer(_hash_terms(text_col)).alias("term"))
    doc_freqs = terms.groupBy("term").count().filter("term IS NOT NULL AND count >= 2")
    term_idfs = doc_freqs.select(
        "term", F.log(F.lit(docs.count()) / F.col("count")).alias("idf")
    )
    return term_idfs.filter(F.col("idf").between(min_idf, max_idf))


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    shares: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
) -> DataFrame:
    """Replace the text column with ``signatures``: one hash per lexicon subset, or null where no terms match.

    Identical texts have identical signatures. A text with fewer than ``min_terms`` lexicon terms would
    match too many others, so its first hash covers all its terms; null and empty texts hash the same.
    Rows are deduplicated on ``key_cols`` (null-safe) and their terms. With a broadcast lexicon, only
    lexicon terms are shuffled, and no shuffle is needed if ``docs`` is already partitioned by a key.
    """
    require(
        len(shares) > 0 and all(0 < fraction <= 1 for fraction in shares),
        "shares must lie between 0 and 1",
    )
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in (text_col.lower(), "signatures")
    ]
    key_aliases = [f"key_{index}" for index in range(len(key_cols))]
    payload_cols = [quoted(name) for name in passthrough_cols if name not in key_cols]
    tokenized = docs.select(
        *[
            F.col(quoted(name)).alias(alias)
            for name, alias in zip(key_cols, key_aliases)
        ],
        F.struct(*payload_cols).alias("carried"),
        _hash_terms(text_col).alias("terms"),
    )
    idf = F.col("idf") if "idf" in lexicon.columns else F.lit(0.0)
    lookup = materialize(
        lexicon.select("term", idf.alias("idf"), F.lit(True).alias("in_band")),
        "lexicon",
    )
    # Regrouping by document sorts every joined row, so exclude the most common terms from the explode.
    hashed = tokenized.withColumns(
        {
            "all_terms": F.xxhash64(F.sort_array("terms")),
            "common": _common_terms(lookup),
        }
    )
    remaining_terms = F.array_prepend(
        F.array_except("terms", "common"), F.lit(None).cast("bigint")
    )
    # Keep common terms and payload on one null-term sentinel row per document to avoid copying them to every term.
    sentinel_cols = {
        name: F.when(F.col("term").isNull(), F.col(name))
        for name in ("common", "carried")
    }
    exploded = hashed.withColumn("term", F.explode_outer(remaining_terms)).withColumns(
        sentinel_cols
    )
    matched = _join_lexicon(exploded.drop("terms"), lookup.drop("idf")).filter(
        "in_band OR term IS NULL"
    )
    doc_terms = matched.groupBy("all_terms", *key_aliases).agg(
        F.sort_array(
            F.concat(F.first("common", ignorenulls=True), F.collect_set("term"))
        ).alias("terms"),
        F.first("carried", ignorenulls=True).alias("carried"),
    )

    def hash_subset(cutoff: Column, subset_id: Column) -> Column:
        subset_terms = F.filter("terms", lambda term: F.hash(term, subset_id) <= cutoff)
        hashes = F.transform(
            F.array(subset_terms),
            lambda terms: F.when(F.size(terms) > 0, F.xxhash64(terms)),
        )
        return F.when(
            (subset_id == 0) & (F.size("terms") < min_terms), F.col("all_terms")
        ).otherwise(hashes[0])

    cutoffs = array_literal(
        [round(fraction * (2**32 - 1)) - 2**31 for fraction in shares], "array<int>"
    )
    key_exprs = {name: F.col(alias) for name, alias in zip(key_cols, key_aliases)}
    output_cols = [
        key_exprs.get(name, F.col("carried")[name]).alias(name)
        for name in passthrough_cols
    ]
    return doc_terms.select(
        *output_cols, F.transform(cutoffs, hash_subset).alias("signatures")
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes over subsets where either text has terms. Identical texts score 1."""
    matches = F.array_compact(
        F.zip_with(
            left, right, lambda a, b: F.when(F.nvl(a, b).isNotNull(), a.eqNullSafe(b))
        )
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches)),
        F.lit(1.0),
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as colon-separated hex hashes, with an empty field for each empty subset."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda value: F.hex(value)), ":", "")
    )


def _common_terms(lexicon: DataFrame) -> Column:
    """Filter ``terms`` to the most common lexicon terms. Spark evaluates the IN list as a hash set lookup."""
    top_terms = (
        lexicon.filter("term IS NOT NULL")
        .orderBy("idf", "term")
        .limit(MAX_LISTED_TERMS)
    )
    in_list = ", ".join(f"{row.term:d}L" for row in top_terms.collect()) or "NULL"
    return F.expr(f"filter(terms, term -> term IN ({in_list}))")


def _join_lexicon(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Left-join the lexicon, broadcasting it if small enough and otherwise shuffling with hot terms salted."""
    if is_broadcastable(lexicon):
        return df.join(F.broadcast(lexicon), "term", "left")
    return lookup_join(df, lexicon, "term", table_bytes=MAX_BROADCAST_BYTES + 1)


def _hash_terms(text_col: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text_col)), F.lit(_TERM_PATTERN), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
