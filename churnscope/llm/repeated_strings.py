"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes picks an anchor, the smallest hash of the short
strings in it. Neighbouring strings with the same anchor form a block, cut at
fixed distances from the anchor, so equal strings of different documents lie in
corresponding blocks whatever surrounds them. A block whose shared middle occurs
once in the corpus can't hold a repeated string. Equal blocks are repeated as a
whole, and only blocks with the same middle but other edges are compared string
by string. Strings are compared by 64-bit hashes.

All comparisons are grouped counts of small rows, so a passage that a third of
all documents share is summed up before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table
from churnscope.session import materialized

LENGTH = 400
ANCHOR_BYTES = 48
BLOCK = 64

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


class RollingHash:
    """64-bit hashes of any substrings of ``data`` from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[:1] = 1
        self.inverse = np.full(len(data) + 1, pow(_BASE, -1, 2**64), np.uint64)
        self.inverse[:1] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def rolling(self, size: int) -> np.ndarray:
        return ((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size]) * np.uint64(0xD6E8FEB86659FD93)


def anchors(rolling: RollingHash, length: int) -> np.ndarray:
    """Position of the anchor of the string that starts at each place; the first of equal hashes counts."""
    low = (rolling.rolling(ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling.sums) - ANCHOR_BYTES, dtype=np.uint64)
    reach, size = length - ANCHOR_BYTES + 1, 1
    while 2 * size <= reach:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < reach:
        low = np.minimum(low[: len(low) - (reach - size)], low[reach - size :])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def text_blocks(texts: list[bytes], length: int = LENGTH) -> pd.DataFrame:
    """Blocks of strings with a common anchor: row, first and last start in the text, and hashes of middle and whole."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    columns = ["row", "first", "last", "middle", "whole"]
    if len(data) < length or not (sizes >= length).any():
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
    rolling = RollingHash(data)
    anchor = anchors(rolling, length)
    rows = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    starts = np.arange(len(anchor))
    place = (anchor - starts) // BLOCK
    fits = starts + length <= ends[rows]
    change = (np.diff(anchor) != 0) | (np.diff(place) != 0) | (np.diff(rows) != 0) | (np.diff(fits) != 0)
    first = np.concatenate([[0], np.flatnonzero(change) + 1])
    last = np.concatenate([first[1:] - 1, [len(anchor) - 1]])
    first, last = first[fits[first]], last[fits[first]]
    # What all strings of the block have in common, up to one block's distances from the anchor.
    a, p = anchor[first], place[first]
    middle = rolling.of(a - p * BLOCK, a - (p * BLOCK + BLOCK - 1) + length) + p.astype(np.uint64)
    edges = ((a - first) * length + (a - last)).astype(np.uint64)
    whole = rolling.of(first, last + length) * np.uint64(3) + edges
    shift = (ends - sizes)[rows[first]]
    return pd.DataFrame(
        {"row": rows[first], "first": first - shift, "last": last - shift, "middle": middle.view(np.int64), "whole": whole.view(np.int64)}
    )


def _slices(texts: list[bytes], size: int = 2_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in runs of about ``size`` bytes, each with the number of its first text."""
    begin, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield begin, texts[begin : i + 1]
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, first, last): starts of strings of ``length`` bytes that occur elsewhere too. ``docs`` has id and text."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), [(t or "").encode() for t in batch["text"]]
            for begin, part in _slices(texts):
                found = text_blocks(part, length)
                found["id"] = ids[begin + found.pop("row")]
                yield found[["id", "first", "last", "middle", "whole"]]

    schema = "id long, first int, last int, middle long, whole long"
    blocks = materialized(docs.mapInPandas(find, schema), "text_blocks")
    shared = blocks.groupBy("middle").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("middle")
    kinds = materialized(
        blocks.join(shared, "middle").groupBy("middle", "whole").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "first", "last")).alias("one")),
        "block_kinds",
    )
    entire = blocks.join(kinds.filter("times > 1").select("middle", "whole"), ["middle", "whole"], "left_semi").select("id", "first", "last")
    # Blocks with the same middle but other edges: one of each kind is compared string by string.
    mixed = kinds.groupBy("middle").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("middle")
    compare = kinds.join(mixed, "middle").select("middle", "times", "one.*")
    wanted = compare.groupBy("id").agg(F.collect_list(F.struct("first", "last", "middle", "times")).alias("parts"))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, parts in zip(batch["id"], batch["text"], batch["parts"], strict=True):
                rolling = RollingHash(np.frombuffer((text or "").encode(), np.uint8))
                first = np.array([p["first"] for p in parts])
                counts = np.array([p["last"] for p in parts]) - first + 1
                starts = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
                hashes = rolling.of(starts, starts + length).view(np.int64)
                yield pd.DataFrame({"id": doc, "start": starts, "times": np.repeat([p["times"] for p in parts], counts), "string": hashes})

    spelled = docs.join(wanted, "id").mapInPandas(spell, "id long, start int, times long, string long")
    spelled = materialized(spelled, "strings")
    again = spelled.groupBy("string").agg(F.sum("times").alias("all")).filter("all > 1").select("string")
    single = spelled.filter("times = 1").join(again, "string", "left_semi").select("id", F.col("start").alias("first"), F.col("start").alias("last"))
    return entire.union(single)


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(``id_col``, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` holds the remaining UTF-8 bytes.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in the same text or another; overlapping occurrences count, and all
    copies go. Null counts as empty, and texts shorter than ``length`` stay
    whole. Ids must be unique whole numbers.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(source, length).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges, strict=True):
            data = (text or "").encode()
            if found is None or not len(found):
                rows.append((len(data), 0, 0, data))
                continue
            marks = np.zeros(len(data) + 1, np.int32)
            np.add.at(marks, [r["first"] for r in found], 1)
            np.add.at(marks, [r["last"] + length for r in found], -1)
            gone = np.cumsum(marks[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = source.join(ranges, "id", "left").select("id", cut("text", "ranges").alias("cut"))
    return joined.select(F.col("id").alias(id_col), "cut.*")


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeated strings, and the digest of what is left."""
    kept = without_repeated_strings(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
