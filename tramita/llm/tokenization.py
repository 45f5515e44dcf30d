"""SentencePiece encoding and decoding of DataFrames, each in one scan without a shuffle.

The model is loaded and compiled on the driver, and its lookup tables are serialised with the tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tramita.llm.arrays import BATCH_BYTES, map_texts
from tramita.llm.piece_model import SentencePieceModel
from tramita.llm.transducer import Decoder, Encoder

# Each distinct word is tokenised once per chunk, so size chunks to fit a full batch, including the
# text that pushes it over the byte limit.
CHUNK_BYTES = BATCH_BYTES + (1 << 20)


def load_default_model() -> SentencePieceModel:
    """Load the 32,000-piece BPE model from the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model"
        )
    return SentencePieceModel.read(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise texts, returning the ``keep`` columns, ``token_ids``, ``n_tokens``, ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text. It is false when normalisation is lossy:
    the text contains a literal space marker, or extra spaces that the model removes.

    Null and empty texts have no tokens. Texts and words are never truncated. BPE ties go to the
    leftmost merge, and unigram shortest-path ties to the path with the longer final piece. Null ids
    and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode(texts: pa.StringArray) -> list:
        token_ids = encoder.encode(texts)
        return [
            token_ids,
            pc.list_value_length(token_ids),
            pc.equal(decoder.decode(token_ids), texts),
        ]

    token_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return map_texts(
        docs.select(*keep, "text"), encode, token_schema, CHUNK_BYTES, CHUNK_BYTES
    )


def decode_documents(tokens_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Control tokens are skipped. Null and out-of-vocabulary token ids decode as the unknown piece. A
    null or empty list decodes to an empty string. Rows are preserved as in ``encode_documents``.
    """
    decoder = Decoder(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", decoder.decode(batch["token_ids"])
            )

    input_df = tokens_df.select("doc_id", col("token_ids").cast("array<int>"))
    return input_df.mapInArrow(
        decode, input_df.select("doc_id").schema.add("text", "string")
    )
