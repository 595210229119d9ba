import pytest

import corpus_pipeline
from halfspace.frames import create_small_dataframe
from halfspace.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows
from tests.llm.samples import reference_duplicate_groups
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_queries import read_column_by_id

PROSE = "The river and the road run side by side to the sea."
ROWS = [
    (1, PROSE),
    (1, PROSE),
    (2, PROSE),
    (3, None),
    (4, ""),
    (None, "It was this."),
    (5, "This was. " * 30_000),
]
RETAINED_BY_STAGE = {
    "toxicity": range(7),
    "language_id": (0, 1, 2, 5, 6),
    "near_dedup": (0, 3, 4, 5, 6),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = [
        "'en' AS lang",
        *(
            f"0 AS {name}"
            for name in ("score", "predicted", "kept", "row", "length", "ids")
        ),
    ]
    return create_small_dataframe(spark, ROWS, "doc_id bigint, text string").selectExpr(
        "*", *extra_columns
    )


def test_pipeline_deduplicates_and_packs_clean_documents(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    packed_ids = {row.doc_id for row in rows}
    labels = read_column_by_id(corpus, "labels", "toxic")
    group_ids = {
        doc_id: group_id
        for doc_id, _, group_id, _ in reference_duplicate_groups(
            list(read_column_by_id(corpus, "documents", "text").items()), 5
        )
    }
    assert len({group_ids[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert {
        doc_id
        for doc_id, toxic in labels.items()
        if not toxic and group_ids[doc_id] == doc_id
    } <= packed_ids
    assert sum(labels.get(doc_id, 0) for doc_id in packed_ids) <= 0.1 * sum(
        labels.values()
    )
    assert (
        count_gapless_sequences(rows, 4096)
        <= sum(row.length for row in rows) // 4096 + 1
    )


@pytest.mark.parametrize("name", RETAINED_BY_STAGE)
def test_filter_stage_keeps_expected_edge_case_rows_unchanged(
    spark, corpus, odd_docs, name
):
    filtered_docs = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, corpus)
    input_rows = odd_docs.collect()
    assert filtered_docs.columns == odd_docs.columns
    assert_same_rows(
        filtered_docs.collect(), [input_rows[i] for i in RETAINED_BY_STAGE[name]]
    )


def test_packs_all_edge_case_rows(spark, corpus, odd_docs):
    first_pieces = corpus_pipeline.pack_sequences(spark, odd_docs, corpus).filter(
        "piece = 0 AND sequence_id IS NOT NULL"
    )
    assert_same_rows(first_pieces.select("doc_id").collect(), [row[:1] for row in ROWS])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, corpus, stage):
    assert (
        stage(
            spark, read_corpus_table(spark, corpus, "documents").limit(0), corpus
        ).collect()
        == []
    )
