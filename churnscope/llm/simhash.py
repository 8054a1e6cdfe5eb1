"""SimHash near-duplicates: exact search by Hamming distance with vantage-point trees.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most
``d // 2`` bits in one of their 32-bit halves. For each half a vantage-point
tree splits the fingerprints into shards by their distance from chosen points.
A fingerprint belongs to one shard, and by the triangle inequality only those
shards whose boundary lies within ``d // 2`` bits of it can hold a partner, so
it visits these as well. Each shard checks full distances and returns a forest
of its links, never all pairs; connected components join the forests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.text import load_table
from churnscope.session import materialized

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints that a shard should hold, and the sample that the trees are fitted on.
SHARD_SIZE = 2048
TREE_SAMPLE = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: each bit is set when over half of the shingle hashes have it.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated
    shingles count each time. Fewer words than a shingle make one shingle; a text
    without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)]), ">u8").astype("<u8")
    # Eight bits at a time, each summed in a byte lane; 255 hashes can't overflow one.
    lanes, cuts = np.uint64(0x0101010101010101), np.arange(0, len(hashes), 255)
    value = 0
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, cuts).view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * sums > len(hashes)).tolist():
            value |= 1 << (8 * byte + bit)
    return value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``id_col``, simhash) of every row; the fingerprint is a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(id_col, simhash(F.col(text_col)).alias("simhash"))


class VantageTree:
    """Splits 32-bit values by their distance from vantage points, ``depth`` times.

    Node ``i`` has the children ``2i + 1`` (within its radius) and ``2i + 2``.
    """

    def __init__(self, sample: np.ndarray, depth: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth, inner = depth, 2**depth - 1
        self.points, self.radii = np.zeros(inner, np.uint32), np.zeros(inner, np.int64)
        members = {0: sample}
        for node in range(inner):
            own = members.pop(node)
            self.points[node] = rng.choice(own) if len(own) else rng.integers(2**32, dtype=np.uint32)
            distance = np.bitwise_count(own ^ self.points[node]).astype(np.int64)
            self.radii[node] = int(np.median(distance)) if len(own) else 16
            near = distance <= self.radii[node]
            members[2 * node + 1], members[2 * node + 2] = own[near], own[~near]

    def shards(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (row, shard) that can hold a value within ``reach``, and whether it is the row's own shard."""
        rows, nodes, home = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count(values[rows] ^ self.points[nodes]).astype(np.int64)
            radius = self.radii[nodes]
            near, far = distance - reach <= radius, distance + reach > radius
            inside = distance <= radius
            rows, nodes, home = (
                np.concatenate([rows[near], rows[far]]),
                np.concatenate([2 * nodes[near] + 1, 2 * nodes[far] + 2]),
                np.concatenate([home[near] & inside[near], home[far] & ~inside[far]]),
            )
        return rows, nodes, home


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after linking the items ``a`` and ``b``: each item points to the smallest of its group."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def shard_links(values: np.ndarray, home: np.ndarray, max_bits: int, half_shift: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of the links between a shard's own values and all values that visit it."""
    values, first = np.unique(values, return_index=True)
    own = np.flatnonzero(home[first])
    halves = (values >> np.uint64(half_shift)).astype(np.uint32)
    roots = np.arange(len(values))
    step = max(1, 4_000_000 // max(1, len(own)))
    for at in range(0, len(values), step):
        near = np.bitwise_count(halves[at : at + step, None] ^ halves[None, own]) <= max_bits // 2
        a, b = np.nonzero(near)
        a, b = a + at, own[b]
        close = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        roots = join_roots(roots, a[close], b[close])
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked], values[roots[linked]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) that connect all values of column simhash within ``max_bits`` bits of each other.

    ``distinct`` holds each fingerprint once. The trees are fitted on a bounded
    sample; every fingerprint is searched, and no link is missed.
    """
    count = distinct.count()
    share = min(1.0, TREE_SAMPLE / max(1, count))
    sample = np.array([r[0] for r in distinct.sample(share, seed=1).limit(2 * TREE_SAMPLE).collect()], np.int64).view(np.uint64)
    depth = max(0, math.ceil(math.log2(max(1, count / shard_size))))
    trees = [VantageTree((sample >> np.uint64(shift)).astype(np.uint32), depth) for shift in (0, 32)]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["simhash"].to_numpy(np.int64)
            for half, tree in enumerate(trees):
                keys = (values.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)
                rows, nodes, home = tree.shards(keys, max_bits // 2)
                yield pd.DataFrame({"half": half, "shard": nodes, "simhash": values[rows], "home": home})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["simhash"].to_numpy(np.int64).view(np.uint64)
        a, b = shard_links(values, shard["home"].to_numpy(bool), max_bits, 32 * int(shard["half"].iloc[0]))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = distinct.select("simhash").mapInPandas(route, "half int, shard long, simhash long, home boolean")
    return routed.groupBy("half", "shard").applyInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(``id_col``, simhash, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits. Texts without words (null, empty, white space)
    have fingerprint zero and are linked like any other. Equal fingerprints are
    searched once, so thousands of copies cost as much as one. A row without an
    id gets the component of its fingerprint.
    """
    prints = materialized(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = materialized(prints.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "simhash_distinct")
    roots = connected_components(near_links(distinct, max_bits))
    member = distinct.join(roots, F.col("simhash") == F.col("node"), "left").select("simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select(id_col, "simhash", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` without the rows whose group has a smaller id; all columns stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    gone = found.filter(f"`{id_col}` != component_id").select(F.col(id_col).alias("_gone_id")).distinct()
    return docs.join(gone, F.col(id_col) == F.col("_gone_id"), "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
