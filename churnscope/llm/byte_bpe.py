"""Byte-level BPE encoding and decoding in numpy matrices.

Words that still need encoding are put into padded matrices by length. In each
round every row merges its leftmost pair of the lowest rank, found through a
hashed pair table, and the matrix is compacted by the column that the merge
freed; rows without a pair left leave it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import PieceCache, load_table, split_pattern

NONE = np.int32(2**31 - 1)
#: Longer words leave the matrices: they merge through a heap instead, in the same order.
MATRIX_BYTES = 128
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the joined token."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), 2**bits - 1
        self.keys, self.joined = np.full(2**bits, -1, np.int64), np.full(2**bits, NONE, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        values, slots = np.fromiter(pairs.values(), np.int32, len(pairs)), self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of keys that meet in a slot, the last one stays
            placed = self.keys[slots] == keys
            self.joined[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Joined id of every pair, NONE where there is none; -1 stands for padding."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        out = np.full(len(keys), NONE, np.int32)
        open_ = np.flatnonzero((left >= 0).ravel() & (right >= 0).ravel())
        slots = self._slots(keys[open_])
        while len(open_):
            found = self.keys[slots]
            hit = found == keys[open_]
            out[open_[hit]] = self.joined[slots[hit]]
            on = ~hit & (found != -1)
            open_, slots = open_[on], (slots[on] + 1) & self.mask
        return out.reshape(left.shape)


class ByteBpe:
    """A byte-level vocabulary given as ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a, b] = rank
        self.pairs = PairTable(pairs)
        self.pieces = PieceCache(self._encode_pieces)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as f:
            return cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())})

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        return self.pieces.encoded(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; each match of the split pattern is encoded by itself."""
        split = [[w.encode() for w in split_pattern().findall(p)] for p in pieces]
        words = list({w for ws in split for w in ws})
        known = dict(zip(words, self.encode_words(words), strict=True))
        return [known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws]) for ws in split]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if (rank := self.ranks.get(word)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(word) > MATRIX_BYTES:
                out[i] = self._merge_long(word)
            else:
                buckets.setdefault(-(-len(word) // 4) * 4, []).append(i)
        for width, rows in buckets.items():
            for at in range(0, len(rows), 20_000):
                self._merge_bucket(words, rows[at : at + 20_000], width, out)
        return out

    def _merge_bucket(self, words: list[bytes], rows: list[int], width: int, out: list[bytes]) -> None:
        data = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in rows]), np.uint8).reshape(-1, width)
        lengths = np.array([len(words[i]) for i in rows])
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[data], -1)
        where = np.array(rows)
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NONE)
            over = best == NONE
            if over.any():
                done = ids[over]
                flat = done[done >= 0].astype("<u4").tobytes()
                ends = 4 * np.cumsum((done >= 0).sum(1))
                for i, a, b in zip(where[over].tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    out[i] = flat[a:b]
                ids, where, ranks, at, best = ids[~over], where[~over], ranks[~over], at[~over], best[~over]
            if not len(ids):
                return
            n, row = len(ids), np.arange(len(ids))
            ids[row, at] = best
            keep = np.ones(ids.shape, bool)
            keep[row, at + 1] = False
            ids = ids[keep].reshape(n, -1)
            keep = np.ones(ranks.shape, bool)
            keep[row, at] = False
            ranks = ranks[keep].reshape(n, -1)
            for start in (at - 1, at):  # only the pairs beside the merged token have changed
                ok = (start >= 0) & (start < ranks.shape[1])
                r, c = row[ok], start[ok]
                ranks[r, c] = self.pairs.ranks(ids[r, c], ids[r, c + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, with a heap of pairs and linked neighbours."""
        tokens = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

        def pair(i: int) -> None:
            if i >= 0 and after[i] < len(word) and (rank := self.ranks.get(tokens[i] + tokens[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, tokens[i] + tokens[after[i]]))

        heap: list[tuple[int, int, bytes]] = []
        for i in range(len(word) - 1):
            pair(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if not tokens[i] or (j := after[i]) >= len(word) or tokens[i] + tokens[j] != joined:
                continue
            tokens[i], tokens[j], after[i] = joined, b"", after[j]
            if after[j] < len(word):
                before[after[j]] = i
            pair(before[i])
            pair(i)
        return np.array([self.ranks[t] for t in tokens if t], "<u4").tobytes()


@cache
def load_bpe(path: str) -> ByteBpe:
    return ByteBpe.from_file(path)


def encoded(docs: DataFrame, text_col: str = "text", out_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``out_col``: the token ids of each text as little-endian unsigned 32-bit integers; null and empty texts have none."""
    path = vocabulary or vocabulary_path()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(load_bpe(path).encode(texts)), dtype=object)

    return docs.withColumn(out_col, encode(F.col(text_col)))


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text: ``id_col``, n_tokens, ids_sha256 and decoded_sha256.

    Null counts as empty, which has no tokens. The decoded bytes of any text are
    its UTF-8 bytes, so ``decoded_sha256`` is also a check of the stored ids.
    """
    path = vocabulary or vocabulary_path()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(path)
        for texts in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                for ids in bpe.encode(texts)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, digest(F.col(text_col)).alias("_digest")).select(id_col, "_digest.*")


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return round_trip(load_table(spark, data_dir, "documents"))
