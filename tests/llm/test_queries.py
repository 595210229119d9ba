"""Test the built-in corpus queries on full tables against reference SQL, tokenizer libraries or held-out labels."""

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfspace.llm import queries
from halfspace.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.llm.samples import reference_duplicate_groups
from tests.llm.test_packing import count_gapless_sequences

LICENSE_LINES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(corpus):
    return read_column_by_id(corpus, "documents", "text")


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.nearest_vectors, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
            )
        expected = connection.execute(queries.equivalent_sql(query.__name__)).fetchall()
    assert_same_rows(query(spark, corpus).collect(), expected)


def test_round_trip_digests_match_sentencepiece(spark, corpus, texts):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_file_path(queries.PIECE_MODEL)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = processor.encode(text)
        hash_inputs = (",".join(map(str, ids)), processor.decode(ids))
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(
        [row[:4] for row in queries.piece_round_trip(spark, corpus).collect()], expected
    )


def test_near_duplicate_groups_match_brute_force_reference(spark, corpus, texts):
    assert sorted(
        queries.near_duplicate_groups(spark, corpus).collect()
    ) == reference_duplicate_groups(list(texts.items()), 2)


def test_packed_pieces_match_tokenizer_ids_and_minimize_sequence_count(
    spark, corpus, texts
):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                )
            )
    rows = queries.packed_pieces(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert count_gapless_sequences(rows, 4096) == math.ceil(
        sum(row.length for row in rows) / 4096
    )


def test_predicts_language_on_held_out_documents(spark, corpus):
    languages = read_column_by_id(corpus, "documents", "lang")
    rows = queries.language_predictions(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_predicts_toxicity_on_held_out_documents(spark, corpus, texts):
    labels = read_column_by_id(corpus, "labels", "toxic")
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > 2 * outcomes.count(
        (1, 0)
    )


def test_detects_license_lines(spark, corpus, texts):
    actual = {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, corpus).collect()
    }
    assert actual == {
        doc_id: [name for name, line in LICENSE_LINES.items() if line in text]
        for doc_id, text in texts.items()
    }
