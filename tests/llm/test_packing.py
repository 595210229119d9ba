import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfspace.frames import create_small_dataframe
from halfspace.llm.bin_search import best_fit_decreasing, improve_packing
from halfspace.llm.packing import assemble_sequences, pack_pieces
from halfspace.llm.queries import WORD_TOKENIZER, tokenizer_file_path
from halfspace.llm.tokenizing import tokenize_and_chunk
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, make_text_df


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_local_search_preserves_pieces_and_never_decreases_squared_fill(lengths):
    initial = best_fit_decreasing(lengths, 50)
    improved = improve_packing(initial, 50)
    assert sorted(chain(*improved)) == sorted(lengths) and all(
        0 < sum(items) <= 50 for items in improved
    )
    assert len(improved) <= len(initial)
    assert sum(sum(items) ** 2 for items in improved) >= sum(
        sum(items) ** 2 for items in initial
    )


@pytest.mark.parametrize(
    ("lengths", "capacity", "before", "after"),
    [([3, 3, 2, 2, 2, 2], 7, 3, 2), ([4, 4, 3, 3, 3, 3] * 30, 10, 70, 60)],
    ids=["two for one", "over many bins"],
)
def test_swaps_reduce_bin_count_after_best_fit(lengths, capacity, before, after):
    initial = best_fit_decreasing(lengths, capacity)
    assert (len(initial), len(improve_packing(initial, capacity))) == (before, after)


def test_grouped_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(512, 1 + int(rng.expovariate(1 / 120))))
        for doc_id in range(3000)
    ]
    pieces = create_small_dataframe(spark, rows, "doc_id int, piece int, length int")
    packed = sorted(pack_pieces(pieces, 512, group_size=200).collect())
    assert [row[:3] for row in packed] == rows
    assert (
        count_gapless_sequences(packed, 512)
        <= math.ceil(sum(row.length for row in packed) / 512) + 1
    )
    assert (
        sorted(pack_pieces(pieces.repartition(3), 512, group_size=200).collect())
        == packed
    )


def test_handles_edge_case_pieces_and_column_collisions(spark):
    rows = [(1, 0, 4), (1, 0, 4), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces = create_small_dataframe(
        spark, rows, "doc_id int, piece int, length int"
    ).selectExpr("*", "'x' AS row", "9 AS Offset")
    packed = pack_pieces(pieces, 10)
    assert packed.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "sequence_id",
        "offset",
    ]
    assert sorted(
        row.doc_id for row in packed.filter("sequence_id IS NULL").collect()
    ) == [2, 3, 4]
    assigned_rows = packed.dropna(subset="sequence_id").collect()
    assert (count_gapless_sequences(assigned_rows, 10), len(assigned_rows)) == (1, 3)
    assert pack_pieces(pieces.limit(0), 10).collect() == []


def test_duplicate_pieces_do_not_skew_groups(spark):
    pieces = spark.range(2000).selectExpr("7 AS doc_id", "0 AS piece", "5 AS length")
    group_sizes = Counter(
        row.sequence_id >> 32
        for row in pack_pieces(pieces, 10, group_size=200).collect()
    )
    assert group_sizes.total() == 2000 and max(group_sizes.values()) < 300


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_assembled_sequences_match_tokenizer_ids(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        " ".join(random_words(3000, 0)),
        " ".join(EDGE_CASE_TEXTS[1:-1]),
    ]
    docs = make_text_df(spark, texts).selectExpr("*", "'old' AS length")
    packed = pack_pieces(
        tokenize_and_chunk(
            docs, tokenizer_file_path(name), 64, end_id=1, by_word=by_word
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(tokens_by_doc.values()) == [
        [*encoding.ids, 1] for encoding in encodings
    ]


def test_per_word_tokenization_matches_full_text_on_random_strings(spark):
    alphabet = [
        *"aAjJsSzZ  \n.,;:!?'-7é",
        *"".join(EDGE_CASE_TEXTS[6:10]),
        "\u0958",
        "\u030c",
    ]
    alphabet += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file_path(WORD_TOKENIZER))
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += [
        " ".join(random_words(2000, 1, letters))
        for letters in ("aBcdefé\u6f22", "abc\u0958\u0130")
    ]
    pieces = tokenize_and_chunk(
        make_text_df(spark, texts),
        tokenizer_file_path(WORD_TOKENIZER),
        1 << 20,
        1,
        by_word=True,
    )
    actual = [
        np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in sorted(pieces.collect())
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_per_word_tokenization_rejects_tokenizers_that_encode_whitespace(spark):
    with pytest.raises(ValueError, match="encodes white space"):
        tokenize_and_chunk(
            make_text_df(spark, []),
            tokenizer_file_path("byte_bpe_50k.json"),
            64,
            end_id=1,
            by_word=True,
        )
