"""Token-id files: one id array per file with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents without gaps. Where each document
ends is a rising sequence, stored in about ``2 + log2(tokens / documents)`` bits
a document; sampled select positions give any single boundary without decoding
the rest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.text import PieceCache, load_table
from churnscope.session import materialized, new_output_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: A file is closed once it holds this many tokens; a document is never cut.
FILE_TOKENS = 8_000_000

MAGIC = b"IDSEF1\0\0"
_HEADER = struct.Struct("<8s6q")
SAMPLE = 256


class EliasFano:
    """A rising sequence of non-negative integers as packed low bits and a unary-coded bitmap of high bits."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        # For every SAMPLE-th element, the byte of the bitmap that holds it and the elements before that byte.
        self.bytes_at = np.searchsorted(ones, np.arange(0, count, SAMPLE), side="right")
        self.before = np.concatenate([[0], ones])[self.bytes_at]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        values = values.astype(np.int64)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + count + 1, np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes())

    def _low(self, i: int) -> int:
        start = i * self.low_bits
        chunk = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return chunk >> (start % 8) & ((1 << self.low_bits) - 1)

    def select(self, i: int) -> int:
        """Element ``i``, found from the nearest sampled position."""
        at, rest = int(self.bytes_at[i // SAMPLE]), i - int(self.before[i // SAMPLE])
        while (ones := int(self.high[at]).bit_count()) <= rest:
            at, rest = at + 1, rest - ones
        bit = [b for b in range(8) if self.high[at] >> b & 1][rest]
        return (8 * at + bit - i) << self.low_bits | self._low(i)

    def values(self) -> np.ndarray:
        """All elements."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return high << self.low_bits | bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def pack(doc_ids: list[int], ids: list[bytes], width: int) -> bytes:
    """The bytes of one file: header, document ids, boundaries and token ids of ``width`` bytes each."""
    ends = EliasFano.encode(np.cumsum([len(x) // width for x in ids], dtype=np.int64))
    low, high, names = ends.low.tobytes(), ends.high.tobytes(), np.array(doc_ids, "<i8").tobytes()
    return b"".join([_HEADER.pack(MAGIC, len(ids), width, ends.low_bits, len(low), len(high), 0), names, low, high, *ids])


class TokenFile:
    """Reads a packed file: any document's ids, or all of them in order."""

    def __init__(self, data: bytes):
        magic, count, width, low_bits, low, high, _ = _HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        at = _HEADER.size
        self.doc_ids = np.frombuffer(data, "<i8", count, at)
        at += 8 * count
        self.ends = EliasFano(count, low_bits, data[at : at + low], data[at + low : at + low + high])
        self.ids = np.frombuffer(data, f"<u{width}", offset=at + low + high)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


@cache
def piece_encoder(path: str) -> tuple[PieceCache, int]:
    """A cached encoder of the tokenizer file at ``path``, and the bytes that one of its ids takes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # in a text, their strings are ordinary text
    width = 2 if tokenizer.get_vocab_size() <= 2**16 else 4

    def encode(pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{width}").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceCache(encode), width


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all texts to ``folder`` in ascending id order; returns the list of files.

    ``folder`` is a path or address that pyarrow can write on every executor.
    Each text is followed by the end id; null and empty texts have only that.
    Rows without an id are left out, rows that repeat one are kept, ordered by
    text. The list (file, shard, part, n_tokens) names the files of finished
    tasks only, so what a lost or repeated task left is never read. An empty
    table writes no file.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        encoder, width = piece_encoder(path)
        end = END_ID.to_bytes(width, "little")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        names: list[int] = []
        ids: list[bytes] = []
        size, part = 0, 0

        def save() -> pd.DataFrame:
            name = f"ids-{uuid.uuid4().hex}.bin"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(names, ids, width))
            return pd.DataFrame({"file": [name], "shard": [TaskContext.get().partitionId()], "part": [part], "n_tokens": [size // width]})

        for batch in batches:
            for name, encoded in zip(batch["id"].tolist(), encoder.encoded(batch["text"]), strict=True):
                names.append(name)
                ids.append(encoded + end)
                size += len(ids[-1])
                if size >= FILE_TOKENS * width:
                    yield save()
                    names, ids, size, part = [], [], 0, part + 1
        if names:
            yield save()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return materialized(ordered.mapInPandas(write, "file string, shard int, part int, n_tokens long"), "token_file_list")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the listed files.

    ``start`` counts the ids of all documents before it in all files, and the
    checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    offsets = files.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    content = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for offset, data in zip(batch["offset"], batch["content"], strict=True):
                file = TokenFile(data)
                ends = file.ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame({"doc_id": file.doc_ids, "start": starts + offset, "n_tokens": ends - starts, "ids_crc32": sums})

    joined = content.join(F.broadcast(offsets.select("file", "offset")), "file").select("offset", "content")
    return joined.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files and read place, length and checksum of every document back."""
    folder = new_output_dir(spark, "token_files")
    return read_token_files(spark, folder, write_token_files(load_table(spark, data_dir, "documents"), folder))
