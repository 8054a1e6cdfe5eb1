"""Alignment of two tokenizers over a corpus, with corpus-wide counts of the token pairs that end together.

Each text is encoded once by both tokenizers. Wherever a token of each ends at the
same byte, the two are linked; these places also cut the text into groups that can
be exchanged for each other. Which left token usually stands for a right one depends
on the counts of all links, so the links are counted outside memory: tasks sort their
(pair, document) records, split them by the right token's id and keep each part as a
compressed run. Runs are merged through a heap, a bounded number at a time, which sums
every pair. Keys are ordered by the right token first, so its best partner is known as
soon as its stretch ends. The counts then stream back over the same runs to the documents.

Of two linked tokens one is the end of the other, so there are fewer different pairs
than bytes in both vocabularies, however large the corpus is. That bounds what is broadcast.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table
from churnscope.session import materialized

LEFT_VOCABULARY = "byte_bpe_50k.json"
RIGHT_VOCABULARY = "piece_bpe_32k.model"

#: Parts by the right token's id, links of a run, and runs that are merged at a time.
RADIX = 16
RUN_LINKS = 2_000_000
FAN_IN = 64
#: Bits of a record that number the document within its run.
_ROW_BITS = 24
_CACHED_PIECES = 250_000
_BLOCK_CHARACTERS = 500_000

#: Neither tokenizer joins anything across the start of a run of blanks and line feeds.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")

Piece = tuple[str, bytes, int, int]


def vocabulary_paths(folder: str | None = None) -> tuple[str, str]:
    """The two tokenizer files in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, LEFT_VOCABULARY), os.path.join(folder, RIGHT_VOCABULARY)


class Aligner:
    """Aligns the tokens of a byte-level BPE file (left) and a sentencepiece model with byte fallback (right)."""

    def __init__(self, left_path: str, right_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left = Tokenizer.from_file(left_path)
        self.left.encode_special_tokens = True  # in a text, their strings are ordinary text
        self.right = SentencePieceProcessor(model_file=right_path)
        names = self.left.get_vocab()
        if any(letter not in names for letter in byte_letters()):
            raise ValueError(f"{left_path} can't spell every byte")
        # Byte-level vocabularies write one letter for each byte.
        self.left_sizes = np.zeros(self.left.get_vocab_size(), np.int64)
        for name, i in names.items():
            self.left_sizes[i] = len(name)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError(f"{right_path} has pieces that go on after a space or hold a line feed")
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.right_sizes = np.array([len(p) for p in self.right_bytes])
        # Every id as text, with what may follow it.
        self.written = {mark: np.array([f"{i}{mark}" for i in range(max(len(self.left_sizes), len(pieces)))], object) for mark in ",|;"}
        self.known: dict[str, Piece | None] = {}

    def align(self, texts: Iterable[str | None]) -> Iterator[Piece | None]:
        """(groups, links, left tokens, right tokens) of a space and each text; None without tokens.

        ``groups`` is written like ``a1,a2|b1;a3|b2``. ``links`` are pairs as 64-bit
        integers, the right token's id times the left vocabulary's size plus the left one's.
        Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give back.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size > _BLOCK_CHARACTERS:
                yield from self._block(waiting)
                waiting, size = [], 0
        yield from self._block(waiting)

    def _block(self, texts: list[str | None]) -> Iterator[Piece | None]:
        whole = {" " + t for t in texts if t and _OTHER_SPACE.search(t)}
        split = [[] if not t else [" " + t] if " " + t in whole else _PIECE.findall(" " + t) for t in texts]
        needed = set().union(*split)
        missing = [p for p in needed if p not in self.known]
        if len(self.known) + len(missing) > _CACHED_PIECES:
            self.known.clear()
            missing = list(needed)
        self.known.update(zip(missing, self._aligned(missing), strict=True))
        for parts in split:
            found = [self.known[p] for p in parts]
            if not found or None in found:
                yield None
            else:
                groups, links, lefts, rights = zip(*found, strict=True)
                yield "".join(groups)[:-1], b"".join(links), sum(lefts), sum(rights)
        for text in whole:
            del self.known[text]

    def _aligned(self, pieces: list[str]) -> list[Piece | None]:
        """The same for single pieces, with a ``;`` after the last group."""
        lefts = [found.ids for found in self.left.encode_batch_fast(pieces, add_special_tokens=False)]
        # The model puts a space before its input. A line feed after it shields the piece; both tokens are cut off.
        rights = [ids[2:] for ids in self.right.encode(["\n" + p for p in pieces], num_threads=1)]
        good = [b"".join([self.right_bytes[i] for i in ids]) == p.encode() for p, ids in zip(pieces, rights, strict=True)]
        linked = self._linked([x for x, ok in zip(lefts, good, strict=True) if ok], [x for x, ok in zip(rights, good, strict=True) if ok])
        return [next(linked) if ok else None for ok in good]

    def _linked(self, lefts: list[list[int]], rights: list[list[int]]) -> Iterator[Piece]:
        """Align all pieces at once: their tokens in a row end at the same bytes where a piece ends."""
        if not lefts:
            return
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (lefts, rights))
        a_ends, b_ends = np.cumsum(self.left_sizes[a]), np.cumsum(self.right_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[at] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[at[a_last]] = True
        links = (b[b_last] * len(self.left_sizes) + a[a_last]).tobytes()
        # Within each group, the left tokens are written before the right ones.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + np.append(0, np.flatnonzero(b_last) + 1)[a_group]] = np.where(a_last, self.written["|"][a], self.written[","][a])
        text[np.arange(len(b)) + (np.flatnonzero(a_last) + 1)[b_group]] = np.where(b_last, self.written[";"][b], self.written[","][b])
        text = text.tolist()
        n_a, n_b = list(map(len, lefts)), list(map(len, rights))
        link_ends = 8 * np.cumsum(a_last)[np.cumsum(n_a) - 1]
        start = link_start = 0
        for i, j, link_end in zip(n_a, n_b, link_ends.tolist(), strict=True):
            yield "".join(text[start : start + i + j]), links[link_start:link_end], i, j
            start, link_start = start + i + j, link_end


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in plain else next(others) for b in range(256)]


@cache
def load_aligner(left_path: str, right_path: str) -> Aligner:
    return Aligner(left_path, right_path)


def packed(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(c.tobytes() for c in columns))


def unpacked(data: bytes, *types: str) -> list[np.ndarray]:
    """The columns of a packed run, which have one length."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    n = len(raw) // sum(np.dtype(t).itemsize for t in types)
    out, at = [], 0
    for t in types:
        out.append(np.frombuffer(raw, t, n, at))
        at += n * np.dtype(t).itemsize
    return out


INDEX = ("<i8", "<i8", "<u4")  # pair, its links, its documents
POSTINGS = ("<u4", "<u4")  # document within the run, its links of the pair


def sorted_runs(links: list[bytes], rows: list[int], left_size: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(part, index, postings) of the (pair, document) records of one run, sorted by pair; ``rows`` number the documents."""
    pairs = np.frombuffer(b"".join(links), np.int64)
    numbers = np.repeat(np.array(rows, np.int64), [len(x) // 8 for x in links])
    records, counts = np.unique(pairs << _ROW_BITS | numbers, return_counts=True)
    pairs = records >> _ROW_BITS
    part = pairs // left_size % RADIX
    for i in np.unique(part):
        own = part == i
        keys, starts = np.unique(pairs[own], return_index=True)
        n = counts[own]
        docs = np.diff(np.append(starts, len(n)))
        postings = packed((records[own] & (2**_ROW_BITS - 1)).astype("<u4"), n.astype("<u4"))
        yield int(i), packed(keys.astype("<i8"), np.add.reduceat(n, starts).astype("<i8"), docs.astype("<u4")), postings


def encoded(docs: DataFrame, id_col: str, text_col: str, left_path: str, right_path: str) -> DataFrame:
    """One row for each document with its own figures, and the runs of its task's links as further rows (with a ``part``)."""
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, part int, index binary, postings binary"
    columns = [c.split()[0] for c in schema.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(left_path, right_path)
        links, numbers, first, waiting = [], [], None, 0

        def runs() -> pd.DataFrame:
            parts = sorted_runs(links, numbers, len(aligner.left_sizes)) if links else ()
            return pd.DataFrame([(first, None, 0, 0, 0, None, *p) for p in parts], columns=columns).astype({"id": object})

        for batch in batches:
            out = []
            for row, doc_id, found in zip(batch["row"].tolist(), batch["id"], aligner.align(batch["text"]), strict=True):
                if found is None:
                    out.append((row, doc_id, 0, 0, 0, "", None, None, None))
                    continue
                groups, pairs, n_a, n_b = found
                out.append((row, doc_id, n_a, n_b, len(pairs) // 8, hashlib.sha256(groups.encode()).hexdigest(), None, None, None))
                if links and (waiting > RUN_LINKS or row - first >= 2**_ROW_BITS):
                    yield runs()
                    links, numbers, waiting = [], [], 0
                if not links:
                    first = row
                links.append(pairs)
                numbers.append(row - first)
                waiting += len(pairs) // 8
            yield pd.DataFrame(out, columns=columns)
        yield runs()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encode, schema)


def merged(indexes: Iterable[bytes]) -> bytes:
    """One index with the summed links of every pair in ``indexes``."""

    def stream(data: bytes) -> Iterator[tuple[int, int]]:
        pairs, links, _ = unpacked(data, *INDEX)
        for at in range(0, len(pairs), 4096):
            yield from zip(pairs[at : at + 4096].tolist(), links[at : at + 4096].tolist(), strict=True)

    keys, totals = array("q"), array("q")
    for pair, n in heapq.merge(*map(stream, indexes)):
        if keys and keys[-1] == pair:
            totals[-1] += n
        else:
            keys.append(pair)
            totals.append(n)
    return packed(np.array(keys, "<i8"), np.array(totals, "<i8"), np.zeros(len(keys), "<u4"))


def pair_counts(runs: DataFrame, fan_in: int = FAN_IN) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair in ascending order, and its links in the whole corpus.

    Each pass merges at most about ``fan_in`` runs of a part in one task, until every part has one.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [group["part"].iloc[0]], "index": [merged(group["index"])]})

    indexes = runs.select("part", "index")
    while True:
        most = indexes.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        slices = -(-most // fan_in)
        shared = F.pmod(F.xxhash64("index"), F.lit(max(1, slices)))
        indexes = materialized(indexes.groupBy("part", shared.alias("slice")).applyInPandas(merge, "part int, index binary"), "pair_counts")
        if slices <= 1:
            break
    # Fewer pairs than bytes in both vocabularies.
    found = [unpacked(r["index"], *INDEX)[:2] for r in indexes.collect()]
    pairs, links = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    order = np.argsort(pairs)
    return pairs[order], links[order]


def best_partners(pairs: np.ndarray, links: np.ndarray, left_size: int) -> np.ndarray:
    """Whether each pair has the most links of all pairs of its right token; pairs are in ascending order."""
    if not len(pairs):
        return np.zeros(0, bool)
    right = pairs // left_size
    starts = np.flatnonzero(np.append(True, right[1:] != right[:-1]))
    return links == np.repeat(np.maximum.reduceat(links, starts), np.diff(np.append(starts, len(pairs))))


def contributions(runs: DataFrame, pairs: np.ndarray, links: np.ndarray, left_size: int) -> DataFrame:
    """(row, n_best, count_sum): what the counts of its links add up to in each document."""
    shared = runs.sparkSession.sparkContext.broadcast((pairs, links, best_partners(pairs, links, left_size)))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, links, best = shared.value
        for batch in batches:
            for first, index, postings in zip(batch["row"], batch["index"], batch["postings"], strict=True):
                keys, _, docs = unpacked(index, *INDEX)
                rows, n = unpacked(postings, *POSTINGS)
                at = np.repeat(np.searchsorted(pairs, keys), docs)
                sums = np.zeros((2, int(rows.max()) + 1), np.int64)
                np.add.at(sums[0], rows, n * best[at])
                np.add.at(sums[1], rows, n * links[at])
                used = np.flatnonzero(sums[1])
                yield pd.DataFrame({"row": first + used, "n_best": sums[0][used], "count_sum": sums[1][used]})

    parts = runs.select("row", "index", "postings").mapInPandas(spread, "row long, n_best long, count_sum long")
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabularies: tuple[str, str] | None = None, fan_in: int = FAN_IN
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_best`` counts the links whose pair is the right token's commonest in the corpus,
    ties included; ``count_sum`` adds up the corpus-wide links of each link's pair. Texts
    without tokens (null, empty, or not given back by a tokenizer) have zeros and an empty
    ``groups_sha256``. Rows that repeat an id are counted each by itself.
    """
    left_path, right_path = vocabularies or vocabulary_paths()
    stage = materialized(encoded(docs, id_col, text_col, left_path, right_path), "aligned_tokens")
    runs = stage.where("part is not null")
    pairs, links = pair_counts(runs, fan_in)
    sums = contributions(runs, pairs, links, len(load_aligner(left_path, right_path).left_sizes))
    zero = F.lit(0).cast("long")
    return (
        stage.where("part is null")
        .join(sums, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_a",
            "n_b",
            "n_groups",
            F.col("n_groups").alias("n_links"),
            F.coalesce("n_best", zero).alias("n_best"),
            F.coalesce("count_sum", zero).alias("count_sum"),
            "groups_sha256",
        )
    )


def aligned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every document."""
    return aligned(load_table(spark, data_dir, "documents"))
