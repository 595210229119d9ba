import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from halfspace.frames import create_small_dataframe
from halfspace.llm.queries import PIECE_MODEL, tokenizer_file_path
from halfspace.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from halfspace.llm.word_cache import WordCache
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, make_text_df


def encode_nested_field(field_number: int, message: bytes) -> bytes:
    """Encode a length-delimited protobuf field. Appending it to a serialized model overrides the values it sets."""
    length_varint = bytes(
        (len(message) >> shift & 0x7F) | (shift < 21) << 7 for shift in range(0, 28, 7)
    )
    return bytes([field_number << 3 | 2]) + length_varint + message


def encode_normalizer_field(rule_name: str, **options: bool) -> bytes:
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **options
    )
    return encode_nested_field(3, normalizer.serialized_normalizer_spec())


PROTECTED_PIECE = encode_nested_field(
    1, encode_nested_field(1, "\uff21\uff22".encode()) + bytes([0x18, 4])
)
VARIANTS = {
    "as given": b"",
    "nfkc": encode_normalizer_field(
        "nfkc", add_dummy_prefix=True, remove_extra_whitespaces=False
    ),
    "trimmed": encode_normalizer_field(
        "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
    )
    + PROTECTED_PIECE,
    "folded": encode_normalizer_field(
        "nmt_nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=True
    ),
}


@pytest.mark.parametrize("variant", VARIANTS)
def test_ids_and_spans_match_sentencepiece_for_each_normalizer(variant):
    serialized = Path(tokenizer_file_path(PIECE_MODEL)).read_bytes() + VARIANTS[variant]
    rng, texts = random.Random(0), list(EDGE_CASE_TEXTS[1:])
    texts += [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:-1]), k=rng.randint(1, 25)))
        for _ in range(1500)
    ]
    processor = SentencePieceProcessor(model_proto=serialized)
    columns = (
        column.to_pylist()
        for column in SentencePieceModel(serialized).encode(pa.array(texts))
    )
    for text, ids, begins, ends in zip(texts, *columns, strict=True):
        expected = processor.encode(text.encode(), return_type="offset_mapping")
        assert (ids, list(zip(begins, ends))) == (
            expected["ids"],
            expected["offsets"],
        ), repr(text)


def test_encodes_full_texts_and_spans_reconstruct_input(spark):
    path = tokenizer_file_path(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    texts = [*EDGE_CASE_TEXTS, "again", "again", " ".join(random_words(2000, 0) * 200)]
    docs = make_text_df(spark, texts).selectExpr("*", "'old' AS ids", "1 AS piece")
    rows = sorted(encode_pieces(docs, path, round_trip=True).collect())
    for text, row in zip((text or "" for text in texts), rows, strict=True):
        assert (row.ids, row.decoded, row.piece) == (
            processor.encode(text),
            processor.decode(row.ids),
            1,
        )
        text_bytes = text.encode()
        assert (
            b"".join(text_bytes[begin:end] for begin, end in zip(row.begins, row.ends))
            == text_bytes
        )
    assert encode_pieces(docs.filter("doc_id < 2"), path).select("ids").collect() == [
        ([],),
        ([],),
    ]
    assert encode_pieces(docs.limit(0), path).collect() == []


def test_decode_returns_null_for_invalid_token_ids(spark):
    path = tokenizer_file_path(PIECE_MODEL)
    id_lists = [
        SentencePieceProcessor(model_file=path).encode("Grüße 😀"),
        [],
        None,
        [5, None],
        [-1],
        [32_000],
    ]
    decoded = decode_pieces(
        create_small_dataframe(spark, enumerate(id_lists), "no int, ids array<int>"),
        path,
    )
    assert [row.decoded for row in sorted(decoded.collect())] == [
        "Grüße 😀",
        "",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(("max_bytes", "n_encoded"), [(1 << 20, 3), (0, 5)])
def test_word_cache_size_affects_misses_but_not_results(max_bytes, n_encoded):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_words, max_bytes)
    assert cache.encode(pa.array([["a", "bc", "a"], []])).to_pylist() == [
        [97, 98, 99, 97],
        [],
    ]
    assert cache.encode(pa.array([["d"], ["bc", "a"]])).to_pylist() == [
        [100],
        [98, 99, 97],
    ]
    assert len(cache_misses) == n_encoded
