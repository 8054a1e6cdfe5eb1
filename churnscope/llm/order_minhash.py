"""Order MinHash: document fingerprints that are sensitive to edit distance.

Plain MinHash compares which substrings two texts share and ignores their
order, so a text with its paragraphs swapped looks unchanged. Here every
substring of ``KMER`` characters is numbered by its occurrence, so repeats count
too. For each of ``SKETCHES`` random orders, the ``TUPLE`` smallest of them are
taken, put back into text order and hashed together. Two texts agree in a
sketch only if they share these substrings in the same order, which insertions,
deletions and moved passages all break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table

KMER = 6
TUPLE = 2
SKETCHES = 64

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Low bits of a sort key that hold a position.
_PLACE_BITS = 24
#: Substrings that are ranked at a time; their ranks mostly fit the processor's cache.
_BLOCK = 2048


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(32))


#: An odd factor for each random order: multiplying by it permutes the 32-bit numbers.
_ORDERS = (_mixed(np.arange(1, 4097, dtype=np.uint64) * _STEP) | np.uint64(1)).astype(np.uint32)


def kmer_codes(text: str, k: int) -> np.ndarray:
    """A hash of the ``k`` characters from every position on; those near the end are shorter."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    padded = np.concatenate([points, np.zeros(k - 1, np.uint64)])
    codes = points.copy()
    for i in range(1, k):
        codes = codes * _STEP + padded[i : i + len(points)]
    return _mixed(codes) & ~np.uint64(2**_PLACE_BITS - 1)


def occurrences(codes: np.ndarray) -> np.ndarray:
    """How often each code occurred before; the low bits of ``codes`` are free."""
    n = len(codes)
    places = np.arange(n, dtype=np.uint64)
    if n < 2**_PLACE_BITS:
        order = np.sort(codes | places) & np.uint64(2**_PLACE_BITS - 1)
    else:
        order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    out = np.empty(n, np.uint64)
    out[order] = places - np.repeat(starts, np.diff(np.append(starts, n))).astype(np.uint64)
    return out


def smallest(ranks: np.ndarray, size: int) -> np.ndarray:
    """Columns of the ``size`` smallest numbers in each row, which are overwritten."""
    rows, found = np.arange(len(ranks)), []
    for _ in range(min(size, ranks.shape[1])):
        found.append(ranks.argmin(1))
        ranks[rows, found[-1]] = 2**32 - 1
    return np.stack(found, axis=1)


def signature(text: str | None, sketches: int = SKETCHES, k: int = KMER, size: int = TUPLE) -> np.ndarray:
    """``sketches`` numbers of 16 bits; all zero for a null or empty text."""
    if not text:
        return np.zeros(sketches, np.uint16)
    codes = kmer_codes(text, k)
    numbered = (_mixed(codes + occurrences(codes)) >> np.uint64(32)).astype(np.uint32)
    orders = _ORDERS[:sketches, None]
    best = [at + smallest(numbered[at : at + _BLOCK] * orders, size) for at in range(0, len(codes), _BLOCK)]
    places = np.concatenate(best, axis=1)
    if len(best) > 1:
        places = np.take_along_axis(places, smallest(numbered[places] * orders, size), axis=1)
    places.sort(axis=1)  # back into text order
    tuples = np.zeros(sketches, np.uint64)
    for column in places.T:
        tuples = _mixed(tuples * _STEP + codes[column])
    return (tuples >> np.uint64(16)).astype(np.uint16)


def fingerprint(text: Column, sketches: int = SKETCHES, k: int = KMER, size: int = TUPLE) -> Column:
    """The signature of each text as four hexadecimal digits a sketch; null counts as empty, whose digits are all 0."""

    @F.pandas_udf("string")
    def digits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([signature(t, sketches, k, size).astype(">u2").tobytes().hex() for t in texts], dtype=object)

    return digits(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of sketches in which two fingerprints of one length agree: 1 for equal texts, near 0 for unrelated ones."""

    @F.pandas_udf("double")
    def agreeing(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=float)
        a, b = (np.frombuffer("".join(side).encode(), "S4").reshape(len(side), -1) for side in (left, right))
        return pd.Series((a == b).mean(1))

    return agreeing(left, right)


def fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint", sketches: int = SKETCHES) -> DataFrame:
    """``docs`` with the fingerprint of each whole text in ``out_col``."""
    return docs.withColumn(out_col, fingerprint(F.col(text_col), sketches))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document."""
    return fingerprints(load_table(spark, data_dir, "documents")).select("doc_id", "fingerprint")
