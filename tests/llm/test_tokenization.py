import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import SYLLABLES, documents, prose, with_conflicting_columns
from tests.support import to_sorted_tuples
from tramita.llm.piece_model import SentencePieceModel
from tramita.llm.tokenization import (
    decode_documents,
    load_default_model,
    encode_documents,
)
from tramita.llm.transducer import Decoder, Encoder

edge_case_texts = st.lists(
    st.text("ab  ▁\n\t\r=-;é😀日本the<s>\0") | st.text(), min_size=1, max_size=20
)


@pytest.fixture(scope="module")
def model():
    return load_default_model()


@pytest.fixture(scope="module")
def machines(model):
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def write_model_file(
    model_dir, scores, model_type, byte_fallback=1, dummy_prefix=1, squeeze=1
):
    """Write a synthetic SentencePiece model as raw protobuf fields and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    content = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for text, score, piece_type in pieces
    )
    content += encode_field(2, bytes([24, model_type, 0x98, 2, byte_fallback]))
    content += encode_field(3, bytes([24, dummy_prefix, 32, squeeze]))
    (model_dir / "made-up.model").write_bytes(content)
    return str(model_dir / "made-up.model")


@settings(max_examples=100, deadline=None)
@given(edge_case_texts)
def test_encode_matches_sentencepiece(machines, library, texts):
    encoder, decoder = machines
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert decoder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), max_size=12))
def test_decode_matches_sentencepiece(machines, library, ids):
    ids_with_bos_eos = [1, *ids, 2]
    assert machines[1].decode(pa.array([ids_with_bos_eos])).to_pylist() == [
        library.decode(ids_with_bos_eos)
    ]


@pytest.mark.parametrize(
    ("model_type", "dummy_prefix", "squeeze"),
    [(1, 1, 1), (1, 0, 0), (2, 1, 1), (2, 0, 0)],
)
def test_models_with_cross_word_pieces_match_sentencepiece(
    tmp_path, model_type, dummy_prefix, squeeze
):
    rng = random.Random(model_type)
    pieces = [
        *"ab▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(60)),
    ]
    # Integer scores produce frequent ties, and their sums don't depend on float precision.
    scores = {piece: -rng.randint(1, 9) for piece in pieces}
    path = write_model_file(
        tmp_path, scores, model_type, dummy_prefix=dummy_prefix, squeeze=squeeze
    )
    texts = [
        "".join(rng.choices("aaabbb  ▁é", k=rng.randrange(30))) for _ in range(2000)
    ]
    texts += ["ab" * 200, "a" * 301, " " * 99]
    actual = Encoder(SentencePieceModel.read(path)).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(path).encode(texts)


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        SentencePieceModel.read(
            write_model_file(tmp_path, {"a": -1}, 2, byte_fallback=0)
        )


def test_round_trip_with_edge_case_rows(spark, model, library):
    rng = random.Random(0)
    long_text = " ".join(prose(rng, 30_000, language) for language in SYLLABLES)
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a▁b",
        long_text,
        long_text.replace(" ", ""),
        "a" * 30_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 3, 3, 5, 6, 7, 8])
    )
    encoded = encode_documents(docs_df, model).toArrow()
    assert encoded["token_ids"].to_pylist() == library.encode(
        [text or "" for text in texts]
    )
    assert encoded["n_tokens"].to_pylist()[:5] == [0, 0, 1, 1, 1]
    assert encoded["round_trip"].to_pylist() == [text != "a▁b" for text in texts]
    decoded_df = decode_documents(
        with_conflicting_columns(spark.createDataFrame(encoded)), model
    )
    assert [text for _, text in to_sorted_tuples(decoded_df)] == [
        (t or "").replace("▁", " ") for t in texts
    ]


def test_decode_handles_invalid_token_ids_and_empty_input(spark, model):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 32_000])],
        "doc_id long, token_ids array<int>",
    )
    assert to_sorted_tuples(decode_documents(token_ids_df, model)) == [
        (0, ""),
        (1, ""),
        (2, " ⁇ " * 3),
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )
