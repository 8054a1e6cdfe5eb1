"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEEDS_PATTERN = re.compile(r"\s\s|\x01")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space turned into one space; null is empty.

    The pattern leaves single spaces alone, so ordinary prose is hardly rewritten.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable way to hold documents out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


@cache
def split_pattern():
    import regex

    return regex.compile(SPLIT_PATTERN)


def pieces(text: str) -> list[str]:
    """Cut ``text`` where the split pattern always has a boundary.

    Words keep the space before them. The pieces concatenate to ``text``, and
    splitting each piece by the pattern gives the same tokens as splitting the
    whole text, so results can be cached per piece. Text with adjacent white
    space goes through the pattern itself.
    """
    if _NEEDS_PATTERN.search(text):
        return split_pattern().findall(text)
    return text.replace("\n", "\x01\n\x01").replace(" ", "\x01 ").split("\x01")


class PieceCache(dict):
    """What an encoder returned per piece, as bytes; a full cache keeps only the pieces in use, so that memory stays bounded."""

    def __init__(self, encode, limit: int = 600_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def encoded(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The joined bytes of each text; new pieces of some million characters are encoded together."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(pieces(text or ""))
            size += len(text or "")
            if size > 4_000_000:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        found = set().union(*texts)
        missing = [piece for piece in found if piece not in self]  # set.difference would go through the whole cache
        if len(self) + len(missing) > self.limit:
            used = {piece: self[piece] for piece in found if piece in self}
            self.clear()
            self.update(used)
        self.update(zip(missing, self.encode(missing), strict=True))
        get = self.__getitem__
        for parts in texts:
            yield b"".join(map(get, parts))


def hashed_words(texts: list[bytes], in_word: np.ndarray, step: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit hash) of every run of bytes that ``in_word`` marks, in order; runs never cross texts.

    ``in_word`` has a flag for each byte value, none for the line feed. Works on
    ``step`` texts at a time, whose arrays mostly fit the processor's cache.
    """
    parts = [_hashed_words(texts[at : at + step], in_word) for at in range(0, max(1, len(texts)), step)]
    return np.concatenate([rows + i * step for i, (rows, _) in enumerate(parts)]), np.concatenate([words for _, words in parts])


def _hashed_words(texts: list[bytes], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    marked = in_word[data]
    edges = np.flatnonzero(np.diff(marked, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.flatnonzero(marked)
    powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
    codes = data[inside].astype(np.uint64) * powers[inside - np.repeat(starts, sizes)]
    words = np.add.reduceat(codes, np.cumsum(sizes) - sizes)
    words = (words ^ (words >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right"), words
