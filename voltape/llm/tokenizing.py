"""Encode texts as SentencePiece ids using streaming Viterbi, and decode ids back to texts.

Both directions take one pass over the rows, without a shuffle. The vocabulary is serialized with
the tasks, so only the driver needs the model file.
"""

import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from voltape.llm.arrays import batch_slices
from voltape.llm.texts import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    iter_text_slices,
    encode_utf8,
)
from voltape.llm.viterbi import StreamingViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# SentencePiece's score for each byte after the first in a unigram model's user-defined piece.
_USER_BYTE_BONUS = float(np.float32(0.1))


class Vocabulary:
    """A unigram or BPE SentencePiece model, with literal spaces in place of its whitespace marker.

    A whitespace marker in the input is therefore treated as an unknown character. With byte
    fallback it survives a round trip, whereas the SentencePiece library would return a space.
    Without byte fallback, consecutive unknown characters collapse into one unknown id. A
    user-defined piece outscores all normal pieces in a unigram model. In a BPE model it is split
    out first and never merged.

    Ties between unigram paths go to the longer last piece. The library accumulates a whole
    text's scores in single precision, so rounding may occasionally make it pick the other path.
    """

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        spec = model.trainer_spec
        piece_types = model.SentencePiece
        if spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if spec.treat_whitespace_as_suffix:
            raise ValueError(
                "models that put spaces at the ends of pieces are not supported"
            )
        self.by_merges = spec.model_type == spec.BPE
        self.scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        user_pieces = []
        for index, entry in enumerate(model.pieces):
            piece = entry.piece.replace(_SPACE_MARK, " ")
            surface = b""
            if entry.type == piece_types.NORMAL:
                self.scores[piece], self._ids[piece], surface = (
                    entry.score,
                    index,
                    piece.encode(),
                )
            elif entry.type == piece_types.USER_DEFINED:
                self._ids[piece], surface = index, piece.encode()
                if self.by_merges:
                    user_pieces.append(piece)
                else:
                    self.scores[piece] = _USER_BYTE_BONUS * (
                        len(entry.piece.encode()) - 1
                    )
            elif entry.type == piece_types.BYTE:
                surface = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                self._byte_ids[surface[0]] = index
            elif entry.type == piece_types.UNKNOWN:
                self._unknown_id = index
                surface = spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())
        pattern = "|".join(map(re.escape, sorted(user_pieces, key=len, reverse=True)))
        self._fixed_pieces = re.compile(pattern) if user_pieces else None
        norm_spec = model.normalizer_spec
        self._prefix = " " if norm_spec.add_dummy_prefix else ""
        normalizes = (
            norm_spec.precompiled_charsmap or norm_spec.remove_extra_whitespaces
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=serialized) if normalizes else None
        )

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def new_encoder(self) -> StreamingViterbi:
        return StreamingViterbi(self.scores, self.by_merges, self.ids_of)

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's ids. Unknown characters fall back to byte ids or the unknown id."""
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[b] for b in piece.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )

    def normalize(self, text: str) -> str:
        if self._normalizer is not None:
            return self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
        return text and self._prefix + text

    def encode(self, text: str, encoder: StreamingViterbi) -> np.ndarray:
        """Encode a whole text as token ids, using an encoder created by this vocabulary."""
        ids = np.concatenate(
            list(self._stretches(self.normalize(text), encoder)), dtype=np.int32
        )
        if self._byte_ids:
            return ids
        is_unknown = ids == self._unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = np.asarray(token_ids.flatten().fill_null(-1))
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(surfaces, b"").to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix) for raw in joined
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(token_ids.is_null()))

    def _stretches(
        self, text: str, encoder: StreamingViterbi
    ) -> Iterator[Sequence[int]]:
        """Yield the ids of user-defined BPE pieces and of the text around them, in order."""
        start = 0
        for match in self._fixed_pieces.finditer(text) if self._fixed_pieces else ():
            yield encoder.encode(text[start : match.start()])
            yield self.ids_of(match[0])
            start = match.end()
        yield encoder.encode(text[start:])


def encode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's text, returning the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    ``round_trip`` indicates whether decoding the ids reproduces the text exactly. An empty text
    has no ids. A null text has null ids and 0 tokens, and decodes to null. Control strings such as
    ``</s>`` are treated as plain text. Invalid UTF-8 is encoded as replacement characters, and so
    fails the round trip. Rows are not deduplicated, and other columns are dropped.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with vocabulary.new_encoder() as encoder:
            for chunk in (
                batch[span]
                for batch in batches
                for span in iter_text_slices(batch["text"])
            ):
                texts = (
                    raw.decode(errors="replace") for raw in encode_utf8(chunk["text"])
                )
                ids = [vocabulary.encode(text, encoder) for text in texts]
                null_mask = np.asarray(chunk["text"].is_null())
                token_ids = pa.array(ids, pa.list_(pa.int32()), mask=null_mask)
                round_trip = pc.equal(
                    vocabulary.decode(token_ids), chunk["text"]
                ).fill_null(True)
                new_columns = [
                    token_ids,
                    pa.array(map(len, ids), pa.int64()),
                    round_trip,
                ]
                yield pa.record_batch(
                    [*chunk.select(keep).columns, *new_columns], schema.names
                )

    limit_arrow_batch_size(df.sparkSession)
    schema = _schema_of(df, keep).add("token_ids", ArrayType(IntegerType()))
    schema.add("n_tokens", "long").add("round_trip", "boolean")
    return df.select(*dict.fromkeys([*keep, "text"])).mapInArrow(encode_batches, schema)


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and ``text``.

    A null list decodes to null. Control ids are skipped, null and out-of-vocabulary ids decode to
    the model's unknown token, and invalid UTF-8 decodes to the replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["token_ids"].value_lengths().fill_null(0))
            for chunk in (batch[span] for span in batch_slices(lengths, SLICE_BYTES)):
                texts = vocabulary.decode(chunk["token_ids"])
                yield pa.record_batch(
                    [*chunk.select(keep).columns, texts], schema.names
                )

    schema = _schema_of(df, keep).add("text", "string")
    return df.select(*dict.fromkeys([*keep, "token_ids"])).mapInArrow(
        decode_batches, schema
    )


def _schema_of(df: DataFrame, columns: Sequence[str]) -> StructType:
    return StructType([df.schema[name] for name in columns])
