"""Groups of spelling variants in a corpus, found through Bloom-guided neighbourhoods.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Comparing all words with each other is out of the question, so
every word generates its edits and asks a broadcast filter whether the edit may
be a word. The filter has a shard for each word length, and each shard is made
of 64-bit blocks: all bits of a word lie in one block, so a question reads one
number. Only edits that the filter knows are written out as text, shuffled and
joined with the vocabulary, which removes what the filter took for words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table
from churnscope.session import materialized

MIN_LENGTH = 5
MIN_COUNT = 3
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 2
#: 2^22 blocks of 8 bytes: the filter never takes more than 32 MB. An overfull one
#: lets more edits through to the join and changes no result.
MAX_BLOCKS = 1 << 22

_WORD = re.compile(r"[a-zÀ-ÿ]+")
_FLUSH_WORDS = 300_000
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def words_of(text: str) -> list[str]:
    """Runs of Latin letters; only A-Z are lower-cased."""
    return _WORD.findall(text.encode().lower().decode())


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n) for every word of at least ``min_length`` characters in ``docs``; null texts have none.

    Each task counts in a table of bounded size before anything is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def flushed() -> pd.DataFrame:
            words = [w for w in counts if len(w) >= min_length]
            out = pd.DataFrame({"word": np.array(words, object), "n": np.array([counts[w] for w in words], np.int64)})
            counts.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(words_of(text))
                    if len(counts) > _FLUSH_WORDS:
                        yield flushed()
        yield flushed()

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str]) -> np.ndarray:
    """A matrix with the code points of ``words``, which have one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64))


def places(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hashed word among ``blocks`` (a power of two), and its four bits there."""
    mixed = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros_like(mixed)
    for i in range(4):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return (mixed >> np.uint64(24) & np.uint64(blocks - 1)).astype(np.int64), bits


def by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """(length, positions) of the words of each length."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def shard_blocks(vocabulary: DataFrame, max_blocks: int) -> dict[int, int]:
    """Blocks of each length's shard: about one for two words, all together at most ``max_blocks`` and one for each length."""
    counts = {r.length: r.words for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).collect()}
    fit = min(1.0, max_blocks / max(1, sum(counts.values())))
    return {length: 1 << max(0, int(words * fit).bit_length() - 1) for length, words in counts.items()}


def word_filter(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> dict[int, np.ndarray]:
    """The filter: for each word length, the blocks of its shard."""
    sizes = shard_blocks(vocabulary, max_blocks)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in by_length(batch["word"]):
                points = code_points(batch["word"].iloc[rows].tolist())
                block, bits = places((points * powers(length)).sum(1, dtype=np.uint64), sizes[length])
                yield pd.DataFrame({"length": length, "block": block, "bits": bits.view(np.int64)})

    filled = vocabulary.select("word").mapInPandas(hashed, "length int, block long, bits long")
    found = filled.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    shards = {}
    for size, blocks in sizes.items():
        shards[size] = np.zeros(blocks, np.uint64)
        own = length == size
        shards[size][block[own]] = bits[own].view(np.uint64)
    return shards


def known(shard: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions in ``sums`` of the hashes that ``shard`` may hold."""
    block, bits = places(sums, len(shard))
    return np.nonzero(shard[block] & bits == bits)


def likely_edits(words: list[str], alphabet: np.ndarray, shards: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """(position in ``words``, edit) for edits that may be words; ``words`` have one length.

    An insertion is a deletion seen from the longer word, and a replacement is seen
    from the word with the smaller character, so each near pair is generated once.
    """
    points = code_points(words)
    length = points.shape[1]
    power = powers(length)
    terms = points * power
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = before[:, -1:]
    if length - 1 in shards:
        sums = before - terms + (whole - before) * _INVERSE
        for row, at in zip(*known(shards[length - 1], sums), strict=True):
            word = words[row]
            if at == 0 or word[at] != word[at - 1]:  # within a run of one letter, every deletion gives the same word
                yield int(row), word[:at] + word[at + 1 :]
    for letter in alphabet:
        # Wraps modulo 2^64, like the sums.
        sums = whole + (np.uint64(letter) - points) * power
        rows, ats = known(shards[length], sums)
        larger = points[rows, ats] < letter
        for row, at in zip(rows[larger].tolist(), ats[larger].tolist(), strict=True):
            yield row, words[row][:at] + chr(letter) + words[row][at + 1 :]


def near_pairs(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(word, n, other, other_n): each pair of near words of ``vocabulary`` (word, n) once."""
    shards = word_filter(vocabulary, max_blocks)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint64)
    shared = vocabulary.sparkSession.sparkContext.broadcast((alphabet, shards))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alphabet, shards = shared.value
        for batch in batches:
            for length, rows in by_length(batch["word"]):
                step = max(1, 200_000 // length)
                for at in range(0, len(rows), step):
                    some = batch.iloc[rows[at : at + step]]
                    edits = list(likely_edits(some["word"].tolist(), alphabet, shards))
                    found = some.iloc[[row for row, _ in edits]]
                    yield found.assign(other=np.array([edit for _, edit in edits], object))

    edits = vocabulary.select("word", "n").mapInPandas(probe, "word string, n long, other string")
    return edits.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) from links (word, form) without circles: the last word that each one leads to.

    Every round doubles the length of the paths that are followed.
    """
    paths = materialized(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        after = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialized(paths.join(after, "root", "left"), "word_roots")
        if longer.where("next is not null").isEmpty():
            return longer.select("word", "root")
        paths = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(vocabulary: DataFrame, ratio: int = FORM_RATIO, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """One row for each word of ``vocabulary`` (word, n; no word twice): word, form, root, n, n_near, form_n.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (of
    equally frequent ones the first in code-point order) if it is at least ``ratio``
    times as frequent as the word, otherwise null. ``root`` is the last word that
    the forms lead to, the word itself if it has none. An empty vocabulary gives no rows.
    """
    pairs = near_pairs(vocabulary, max_blocks)
    both = pairs.selectExpr("stack(2, word, n, other, other_n, other, other_n, word, n) as (word, n, other, other_n)")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.less") >= ratio * F.col("n")
    near = materialized(
        near.select("word", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "near_words"
    )
    roots = followed(near.where("form is not null"))
    return (
        vocabulary.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def corpus_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``spelling_variants`` of the words that occur at least ``min_count`` times in ``docs``."""
    frequent = word_counts(docs, text_col, min_length).where(F.col("n") >= min_count)
    return spelling_variants(materialized(frequent, "vocabulary"))


def corpus_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in the documents as they are."""
    return corpus_variants(load_table(spark, data_dir, "documents"))
