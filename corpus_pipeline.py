"""Corpus pipeline: toxicity filtering, language filtering, near-deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. The filters preserve the input schema, including
extra columns, and empty input produces empty output. When run as a script, the pipeline also
assembles and writes the training sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import repartition_if_small
from halfspace.llm.filters import drop_toxic, drop_unidentified
from halfspace.llm.language import fit_language_model
from halfspace.llm.minhash import MinHash
from halfspace.llm.near_duplicates import drop_near_duplicates
from halfspace.llm.packing import assemble_sequences, pack_pieces
from halfspace.llm.queries import SEQUENCE_LENGTH, document_pieces
from halfspace.llm.tables import read_corpus_table
from halfspace.llm.toxicity import fit_toxicity
from halfspace.session import build_session
from halfspace.sources.scratch import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Rows with null text are kept."""
    docs = _prepare_documents(docs)
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language with probability above 0.5."""
    docs = _prepare_documents(docs)
    return drop_unidentified(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with no words or no id are kept."""
    return drop_near_duplicates(
        _prepare_documents(docs), MinHash(shingle_words=5, threshold=0.8)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its sequence position, token ``ids`` and their checksum."""
    packed_df = pack_pieces(
        document_pieces(_prepare_documents(docs)), SEQUENCE_LENGTH
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Repartition small inputs and cap Arrow batches at 8 MB unless the session already sets a limit."""
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 8 << 20)
    return repartition_if_small(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
