import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_query_plan, rows, table
from tillhouse.llm import piece_lattice, pieces, queries


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=queries.piece_model_path())


def build_unigram_model(scores):
    """Serialize a synthetic unigram model without byte fallback as a protobuf containing only pieces."""

    def serialize_piece(piece, score, piece_type):
        body = b"\n%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%s" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


def test_bpe_token_ids_match_sentencepiece(library):
    rng = random.Random(1)
    vocabulary = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(vocabulary, k=12)) for _ in range(4_000)]
    texts += ["".join(rng.choices("ae tn\n=-*1😀\0𐍈", k=40)) for _ in range(2_000)]
    texts += [
        f"{char * size}{suffix}"
        for char in " a=.0"
        for size in range(70)
        for suffix in ("", "the")
    ]
    assert pieces.PieceModel(library.serialized_model_proto()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_token_ids_for_very_long_words_match_sentencepiece(library):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(alphabet, k=300_000)) for alphabet in ("acgt", "etaoinshr")
    ]
    texts += [
        f"{prefix}{pattern * 60_000}"
        for prefix in ("", "the")
        for pattern in ("a", " ", "=", "ab", "there", "-=")
    ]
    model = pieces.PieceModel(library.serialized_model_proto())
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(("window", "overlap"), [(4, 1), (24, 9)])
def test_window_size_does_not_affect_token_ids(library, monkeypatch, window, overlap):
    monkeypatch.setattr(piece_lattice, "WINDOW", window)
    monkeypatch.setattr(piece_lattice, "OVERLAP", overlap)
    rng = random.Random(window)
    parts = ["a", "e", "n", "the", "ation", "inter", " ", "=", "-", "é", "𐍈"]
    texts = [
        "".join(part * rng.choice([1, 1, 2, 19]) for part in rng.choices(parts, k=8))
        for _ in range(60)
    ]
    model = pieces.PieceModel(library.serialized_model_proto())
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_token_ids_match_sentencepiece():
    rng = random.Random(2)
    parts = ["".join(rng.choices("abcé", k=rng.randint(2, 5))) for _ in range(150)]
    scores = {
        piece: -rng.randint(32, 400) / 32
        for piece in [*"▁abc", *parts, *(f"▁{part}" for part in parts[:50])]
    }
    texts = [
        "".join(rng.choices("aaabbbccé  xy", k=rng.randint(0, 60)))
        for _ in range(2_000)
    ]
    reference = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    model = pieces.PieceModel(build_unigram_model(scores))
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_document_tokens_encodes_every_document_without_shuffle(
    spark, sample_dir, library
):
    encoded_df = queries.document_tokens(spark, sample_dir)
    expected = [
        (doc["doc_id"], library.encode(doc["text"]), True)
        for doc in read_records(sample_dir, "documents")
    ]
    assert sorted(rows(encoded_df, "doc_id", "token_ids", "round_trips")) == sorted(
        expected
    )
    assert "Exchange" not in get_query_plan(encoded_df)


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "<s>\r\n\t<0x41>",
        "𐍈 字",
        generate_text(1, 400_000),
        "ab" * 3_000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (2, " "), (None, "no id")]),
        "token_ids",
    )
    encoded_df = pieces.encode(docs_df, queries.piece_model_path())
    decoded_df = pieces.decode(encoded_df, queries.piece_model_path())
    assert collect_multiset(
        decoded_df.filter("round_trips"), "doc_id", "text", "key"
    ) == collect_multiset(docs_df, "doc_id", "text", "key")


def test_flags_text_that_does_not_round_trip(spark):
    encoded_df = pieces.encode(
        create_documents_df(spark, ["a▁b", None, ""]), queries.piece_model_path()
    )
    assert collect_multiset(encoded_df, "n_tokens", "round_trips") == Counter(
        [(2, False), (0, True), (0, True)]
    )


def test_decodes_edge_case_token_ids(spark, library):
    valid_ids = [
        [1, 272, 2],
        [1, 2],
        [],
        [229, 153, 300],
        [35, 300],
        [28705, 28705, 300],
    ]
    token_ids_df = table(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in [*valid_ids, [300, -4, None, 99_999], None]],
    )
    expected = [*map(library.decode, valid_ids), library.decode([300, 0, 0, 0]), None]
    assert [
        text
        for _, text in rows(pieces.decode(token_ids_df, queries.piece_model_path()))
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert pieces.encode(
        create_documents_df(spark, []), queries.piece_model_path()
    ).isEmpty()
