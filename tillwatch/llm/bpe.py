"""Encode documents to BPE token ids and decode them again, row by row and without a shuffle."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    substring,
    transform,
    unhex,
)

from tillwatch.llm.batches import map_bytes, encode_utf8
from tillwatch.llm.transducers import Decoder, Encoder, Vocabulary

_CHUNK = 1 << 14


def _iter_chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + _CHUNK] for start in range(0, len(sequence), _CHUNK)
    )


class _Codec:
    """A BPE encoder and decoder, initialized lazily in each task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._vocabulary)

    @cached_property
    def _decoder(self) -> Decoder:
        return Decoder(self._vocabulary)

    def encode(self, text: bytes) -> np.ndarray:
        return np.concatenate(
            list(self._encoder.encode(_iter_chunks(text.decode(errors="replace"))))
        )

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self._decoder.decode(_iter_chunks(ids)))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, replacing `text` with `n_tokens` and `token_ids`.

    The ids are an array or, if `packed`, little-endian unsigned 32-bit integers as stored in
    training files. With `round_trip`, they are also decoded into `decoded` in the same pass.

    No tokens are prepended or appended, but added tokens that appear in the text are recognized.
    Null and empty texts produce no tokens. Every row is encoded regardless of its other columns,
    which pass through unless they share a name with an output column. Text is never truncated, and
    an empty input produces an empty result.
    """
    codec = _Codec(vocabulary)

    def encode_batch(texts: list[bytes]) -> list[list]:
        encoded = [codec.encode(text) for text in texts]
        token_ids = [
            ids.astype("<u4").tobytes() if packed else ids.view(np.int32)
            for ids in encoded
        ]
        columns = [[len(ids) for ids in encoded], token_ids]
        return (
            [*columns, [codec.decode(ids) for ids in encoded]]
            if round_trip
            else columns
        )

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_bytes(
        docs,
        [encode_utf8()],
        encode_batch,
        f"{schema}, decoded string" if round_trip else schema,
    )


def _pack_big_endian(ids: Column) -> Column:
    hex_ids = transform(
        ids, lambda token_id: substring(F.hex(token_id + (1 << 32)), -8, 8)
    )
    return unhex(array_join(hex_ids, ""))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's `token_ids` (an array or packed binary) with the decoded `text`.

    Null decodes to an empty string, and null or unknown ids are skipped. Incomplete UTF-8 sequences
    decode to the Unicode replacement character.
    """
    codec = _Codec(vocabulary)
    ids = col("token_ids")
    is_packed = dict(df.dtypes)["token_ids"] == "binary"
    packed, dtype = (ids, "<u4") if is_packed else (_pack_big_endian(ids), ">u4")

    def decode_batch(buffers: list[bytes]) -> list[list[str]]:
        return [[codec.decode(np.frombuffer(buffer, dtype)) for buffer in buffers]]

    return map_bytes(
        df, [coalesce(packed, lit(b""))], decode_batch, "text string", ["token_ids"]
    )
