"""SentencePiece encoding and decoding of a text column.

The `sentencepiece` package is only used to load the model and apply its normalisation rules. Tokenisation uses the
batched Viterbi pass in `piece_lattice`, which produces the same ids as that package for both unigram and BPE models.
Models with user-defined symbols are not supported: those symbols are treated as ordinary pieces.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.piece_lattice import BpeMergeOrder, PieceHashIndex, Viterbi
from tillhouse.llm.texts import bounded_batches

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10


@shields_other_columns
def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise `text` without truncation, replacing it with `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the ids decode to the original text. It is false only where the model itself is lossy,
    as with U+2581, which represents a space. Null text yields null ids and empty text an empty array; both have 0
    tokens and round-trip. All rows are preserved, including duplicates, and existing output columns are overwritten.
    Requires no shuffle.
    """
    model = PieceModel(Path(model_path).read_bytes())
    token_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens int, round_trips boolean"
    )
    token_columns = token_schema.names

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            ids = model.encode(batch["text"])
            round_trips = pc.equal(model.decode(ids), batch["text"]).fill_null(True)
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    ids,
                    ids.value_lengths().fill_null(0),
                    round_trips,
                ],
                passthrough.column_names + token_columns,
            )

    docs = docs.drop(*token_columns)
    return docs.mapInArrow(
        encode_batches, StructType([*docs.drop("text").schema, *token_schema])
    )


@shields_other_columns
def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids` into a `text` column, overwriting any existing one. A null array yields null text.

    Control ids are skipped, null or out-of-vocabulary ids decode to the model's unknown token, and invalid UTF-8
    bytes decode to U+FFFD.
    """
    model = PieceModel(Path(model_path).read_bytes())

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "token_ids"):
            yield batch.append_column("text", model.decode(batch["token_ids"]))

    encoded = encoded.drop("text")
    return encoded.mapInArrow(
        decode_batches, StructType(list(encoded.schema)).add("text", "string")
    )


class PieceModel:
    """An array-backed SentencePiece model whose memory footprint depends only on the vocabulary."""

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        vocab_ids = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(token_id): token_id
            for token_id in vocab_ids
            if not any(check(token_id) for check in special_checks)
        }
        scores = np.array(
            [model.get_score(token_id) for token_id in vocab_ids], np.float32
        )
        self._unknown = model.unk_id()
        scores[self._unknown] = (
            scores[list(piece_to_id.values())].min() - _UNKNOWN_PENALTY
        )
        piece_index = PieceHashIndex(piece_to_id)
        merges = (
            None
            if _is_unigram(model)
            else BpeMergeOrder(piece_to_id, scores, piece_index)
        )
        self._viterbi = Viterbi(piece_index, scores, self._unknown, merges)

        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in piece_to_id for pair in pairwise(piece.encode())
        }:
            self._joinable[pair] = True

        surfaces = {
            token_id: piece.replace(_SPACE_MARKER, " ").encode()
            for piece, token_id in piece_to_id.items()
        }
        surfaces |= {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self._byte_ids.tolist())
        }
        surfaces[self._unknown] = model.decode([self._unknown]).encode()
        # The second half of the table is for a text's first piece, which drops the leading space added by normalisation.
        initial_surfaces = surfaces | {
            token_id: model.decode([token_id]).encode()
            for piece, token_id in piece_to_id.items()
            if piece[0] == _SPACE_MARKER
        }
        self._surfaces = pa.array(
            [
                table.get(token_id, b"")
                for table in (surfaces, initial_surfaces)
                for token_id in vocab_ids
            ]
        )
        self._silent = np.array([token_id not in surfaces for token_id in vocab_ids])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is segmented only once."""
        normalised = [
            self._model.normalize(text) if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, normalised)])
        data = np.frombuffer(b"".join(normalised), np.uint8)
        # Split words between bytes that are never adjacent in any piece, so that no piece spans two words.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        flat_ids = ids.values.to_numpy()
        # Collapse consecutive unknown characters into a single unknown token.
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero(
                (flat_ids[1:] == self._unknown) & (flat_ids[:-1] == self._unknown)
            )
            + 1,
            offsets,
        )
        offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        flat_ids = np.delete(flat_ids, repeated_unknowns)
        return pa.ListArray.from_arrays(offsets, flat_ids, mask=texts.is_null())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_offsets = np.cumulative_sum(
            pc.utf8_length(words).to_numpy(), include_initial=True
        )
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        ids_by_end = self._viterbi.segment(code_points, word_offsets)

        token_counts = (ids_by_end >= 0).astype(np.int64)
        is_byte_fallback = (ids_by_end == self._unknown) & (
            self._byte_ids[0] != self._unknown
        )
        token_counts[is_byte_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_byte_fallback], "right"
        )
        ids = np.repeat(ids_by_end, token_counts)
        fallback_bytes = (
            code_points[is_byte_fallback].tobytes().decode("utf-32-le").encode()
        )
        ids[np.repeat(is_byte_fallback, token_counts)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            np.cumulative_sum(token_counts, include_initial=True)[word_offsets], ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._silent)
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        offsets = np.cumulative_sum(
            token_ids.value_lengths().fill_null(0).to_numpy(), include_initial=True
        )
        visible_positions = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=token_ids.is_null()
        )
        texts = pc.binary_join(surfaces, b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text and text.decode(errors="surrogateescape")
                for text in texts.to_pylist()
            )
            return pa.array(
                [text and re.sub("[\udc80-\udcff]", "�", text) for text in escaped],
                pa.string(),
            )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model. The package does not expose the model type, but only unigram supports n-best encoding."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
