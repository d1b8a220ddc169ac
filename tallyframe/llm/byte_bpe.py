"""Byte-level BPE encoding and decoding through a sentencepiece model.

A byte-level vocabulary lists byte strings with their merge ranks. Here it is
written out as a sentencepiece BPE model: every byte becomes one printable
character, every token the string of its bytes' characters, with the negative
rank as its score, so that sentencepiece merges in rank order. Normalisation
is switched off. Texts are split into pre-tokens, which are encoded one by
one; decoding maps each id back to its piece and each character to its byte.

The model is a few megabytes whatever the corpus, and travels with the tasks.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyframe.llm.chunks import (SPLIT_PATTERN, ChunkEncoder, byte_characters,
                                       few_at_a_time)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank a line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[n] for n in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n % 2**64)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _piece(text: str, score: float, kind: int) -> bytes:
    return _block(1, _block(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score)
                  + _number(3, kind))


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise the ranked tokens as a sentencepiece model (protocol buffer)."""
    shown = byte_characters()
    pieces = [_piece(token.decode("latin-1").translate(shown), -rank, 1)
              for rank, token in enumerate(tokens)]
    pieces.append(_piece("<unk>", 0, 2))  # required, never produced: all bytes are known
    trainer = _number(3, 2) + _number(4, len(pieces)) + _number(40, len(tokens))
    trainer += b"".join(_number(field, -1) for field in (41, 42, 43))  # no start, end, padding
    # No leading space, no removal of extra white space, no escaped spaces.
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


def _per_text(docs: DataFrame, out: str, make) -> DataFrame:
    """Add the binary column ``out``, made from the second column.

    ``make()`` gives a task its function from lists of values to lists of bytes.
    """
    schema = T.StructType([*docs.schema, T.StructField(out, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            start = 0
            for values in few_at_a_time(batch.column(1)):
                part = batch.slice(start, len(values))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(convert(values), pa.binary())], names=schema.names)
                start += len(values)

    return docs.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def _encoder(model: bytes, pattern: str) -> ChunkEncoder:
    """Stays in a worker from task to task, with the chunks that it remembers."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return ChunkEncoder(partial(pieces.encode, num_threads=1), pattern)


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Rows ``(id, ids)``: each text's token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty binary value). Rows, repeated
    ones too, map one to one; other columns are not carried.
    """
    def make():
        encoder = _encoder(model, pattern)
        return lambda texts: encoder.encode([text or "" for text in texts])

    return _per_text(docs.select(id_col, text_col), "ids", make).select(id_col, "ids")


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """Rows ``(id, ids, decoded)``: the bytes that the ids of each row stand for.

    Null ids decode to no bytes. An id outside the vocabulary is an error.
    """
    def make():
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        tokens = [bytes(map(byte_of.__getitem__, pieces.id_to_piece(n)))
                  for n in range(pieces.get_piece_size() - 1)]
        return lambda rows: [b"".join(map(tokens.__getitem__, memoryview(ids or b"").cast("I")))
                             for ids in rows]

    return _per_text(encoded.select(id_col, ids_col), "decoded", make)
