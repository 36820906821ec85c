"""Encode documents to SentencePiece token ids and decode them back, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import split_batches_by_size
from examlake.llm.corpus import select_texts
from examlake.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from examlake.llm.transducer import Encoder
from examlake.operators.columns import column

# The text that SentencePiece emits when decoding the unknown piece.
UNKNOWN_TEXT = " ⁇ "


def load_model(path: str) -> PieceModel:
    """Load a model file on the driver. The model is shipped to executors in the task closure."""
    with open(path, "rb") as file:
        return parse_model(file.read())


def encode_documents(
    docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    Token ids match SentencePiece's output for the full text, without BOS or EOS tokens.
    ``round_trip`` is true if decoding them reproduces the text byte for byte. It is false if the
    text contains U+2581 (decoded as a space) or invalid UTF-8 (decoded as U+FFFD), or if the
    model collapses spaces in it.

    Null and empty texts produce no tokens. Null ids and duplicate rows pass through unchanged.
    Other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = decoder = None
        for batch in split_batches_by_size(batches):
            if encoder is None:
                encoder, decoder = Encoder(model), Decoder(model)
            texts = batch["text"].to_pylist()
            encoded = [encoder.encode(text.decode(errors="replace")) for text in texts]
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            token_ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), "<i4")
            )
            decoded = [text.encode() for text in decoder.decode(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "n_tokens": np.diff(offsets),
                    "round_trip": list(map(bytes.__eq__, decoded, texts)),
                }
            )

    return (
        select_texts(docs, id_col, text_col)
        .drop("text_hash")
        .mapInArrow(
            encode_batches,
            "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
        )
    )


def decode_documents(
    encoded_df: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode the token ids in each row, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string, and control pieces are skipped. Null and
    out-of-vocabulary token ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            texts = pa.array(decoder.decode(batch["ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    token_ids = F.coalesce(
        column(ids_col).try_cast("array<int>"), F.array().cast("array<int>")
    )
    ids_df = encoded_df.select(
        column(id_col).cast("long").alias("doc_id"), token_ids.alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class Decoder:
    """The inverse transducer. With one arc per token id, decoding reduces to a table lookup."""

    def __init__(self, model: PieceModel) -> None:
        piece_bytes = list(map(_piece_to_bytes, model.pieces, model.kinds))
        self._spellings = pa.array([*piece_bytes, UNKNOWN_TEXT.encode()], pa.binary())
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        self._opens_with_prefix = {
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if strip_prefix and piece.startswith(SPACE_SYMBOL)
        }
        self._silent = {
            piece_id for piece_id, kind in enumerate(model.kinds) if kind == CONTROL
        }

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        unknown_id = len(self._spellings) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        offsets = token_ids.offsets.to_numpy() - token_ids.offsets[0].as_py()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )
        texts = []
        for text, start, end in zip(joined.to_pylist(), offsets, offsets[1:]):
            first_id = next(
                (token for token in ids[start:end] if token not in self._silent), None
            )
            texts.append(
                text[first_id in self._opens_with_prefix :].decode(errors="replace")
            )
        return texts


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    special_texts = {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
    return special_texts.get(kind, piece.replace(SPACE_SYMBOL, " ")).encode()
