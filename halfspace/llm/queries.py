"""Queries that apply each corpus operator to a full table. Each takes ``(spark, folder)``.

Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``. Where a query can be expressed
in SQL, ``sql/<query>.sql`` contains the DuckDB equivalent, and the tests compare the two results.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe, repartition_if_small
from halfspace.llm.language import fit_language_model, identify_language
from halfspace.llm.licenses import scan_licenses
from halfspace.llm.minhash import MinHash
from halfspace.llm.near_duplicates import find_near_duplicates
from halfspace.llm.packing import pack_pieces
from halfspace.llm.sentence_pieces import encode_pieces
from halfspace.llm.tables import read_corpus_table
from halfspace.llm.tokenizing import tokenize_and_chunk
from halfspace.llm.top_k import quantize, top_k
from halfspace.llm.toxicity import fit_toxicity, score_toxicity
from halfspace.llm.url_filter import RULE_SCHEMA, apply_url_rules
from halfspace.llm.warc import read_archives, resolve_revisits, write_archives
from halfspace.sources.scratch import new_scratch_path

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matching rule from :data:`URL_RULES` and verdict (allow by default)."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids, decoded text and byte spans."""
    encoded = encode_pieces(
        _read_texts(spark, folder), tokenizer_file_path(PIECE_MODEL), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("begins", "ends").alias("spans_hash"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        _read_texts(spark, folder), MinHash(shingle_words=2, threshold=0.8)
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = repartition_if_small(
        read_corpus_table(spark, folder, "documents").select(
            "doc_id", "text", "lang", _is_held_out(4, 2)
        )
    )
    model = fit_language_model(docs.filter("held_out IS NOT TRUE"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's placement and token id checksum."""
    pieces = document_pieces(_read_texts(spark, folder))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, their most restrictive category and the supporting sentences."""
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id", "licenses", "category", "evidence"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out of training for evaluation."""
    docs = _read_texts(spark, folder)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC with duplicate payloads as revisit records, then read back and index the archives."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, folder, "pages"), archive_path, min_revisit_bytes=1000
    )
    index = resolve_revisits(read_archives(spark, archive_path))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise documents with :data:`WORD_TOKENIZER` and split them into pieces no longer than one sequence."""
    return tokenize_and_chunk(
        docs, tokenizer_file_path(WORD_TOKENIZER), SEQUENCE_LENGTH, END_ID, by_word=True
    )


def tokenizer_file_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def equivalent_sql(query_name: str) -> str:
    """Return the SQL statement equivalent to the named query."""
    return files(__package__).joinpath("sql", f"{query_name}.sql").read_text("utf-8")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")
