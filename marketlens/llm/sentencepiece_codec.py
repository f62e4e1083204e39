"""SentencePiece ids of texts, and texts of ids, exactly as the library gives them.

Where no piece of the model reaches from an ordinary character over a
white-space marker, merges never cross the start of a marked word.  Each
distinct marked word is then segmented once for many texts and its ids are
joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from .sharing import held, share
from .words import in_chunks

CACHED_CHUNKS = 300_000
MARK = "▁"  # how the library writes a space


class ChunkCodec:
    """Encodes by a table of distinct chunks (a run of spaces and the word behind it)."""

    def __init__(self, model: bytes):
        self.model, self.library, self.table = model, None, {}

    def __getstate__(self):
        return {"model": self.model, "library": None, "table": {}}

    def load(self) -> sentencepiece.SentencePieceProcessor:
        """The library's processor, made once in each worker."""
        if self.library is None:
            self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
            self.crossing = any(MARK in piece.lstrip(MARK) for piece in pieces)
            self.chunk = re.compile(f"[ {MARK}]+[^ {MARK}]*")
            self.space = np.int32([self.library.piece_to_id(MARK)]).tobytes()
        return self.library

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after the other."""
        library = self.load()
        if self.crossing or not text:
            return np.array(library.encode(text), np.int32).tobytes()
        chunks = self.chunk.findall(" " + text)
        table = self.table
        if len(table) > CACHED_CHUNKS:
            table.clear()
        new = [c for c in set(chunks) if c not in table]
        # The library puts a space before each text itself: here, the chunk's first.
        for chunk, ids in zip(new, library.encode([c[1:] for c in new], num_threads=1)):
            table[chunk] = np.array(ids, np.int32).tobytes() if len(chunk) > 1 else self.space
        return b"".join(map(table.__getitem__, chunks))


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with its token ids (array of int) in ``ids_col``, which replaces a column of that name.

    ``model`` is the content of a model file.  Null and empty texts have no
    ids.  Begin and end ids are not added.
    """
    shared = share(docs, ChunkCodec(model))
    kept = [c for c in docs.columns if c != ids_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for part in in_chunks(texts):
                ids = [held(shared).encode(text or "") for text in texts[part]]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names=[*kept, ids_col])

    schema = docs.select(*[docs[c] for c in kept]).schema.add(ids_col, ArrayType(IntegerType()))
    return docs.select(*[docs[c] for c in kept], docs[text_col].alias("_text")).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: bytes, ids_col: str = "token_ids",
                     text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_col``, which replaces a column of that name.

    Null and empty lists give an empty text.
    """
    shared = share(encoded, ChunkCodec(model))
    kept = [c for c in encoded.columns if c != text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = held(shared).load()
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            texts = [library.decode(x.values.to_pylist()) if x.is_valid and len(x) else "" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*kept, text_col])

    schema = encoded.select(*[encoded[c] for c in kept]).schema.add(text_col, "string")
    return encoded.select(*[encoded[c] for c in kept], encoded[ids_col].alias("_ids")).mapInArrow(decode, schema)
