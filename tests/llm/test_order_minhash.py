"""Order MinHash against a direct reading of its definition, and what it is for."""

import random

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import order_minhash


def test_occurrences_and_smallest_match_plain_loops():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 9, 500).astype(np.uint64) << np.uint64(30)
    seen, want = {}, []
    for c in codes.tolist():
        want.append(seen.get(c, 0))
        seen[c] = want[-1] + 1
    assert order_minhash.occurrences(codes).tolist() == want
    ranks = rng.permutation(600).reshape(6, 100).astype(np.uint32)
    assert order_minhash.smallest(ranks.copy(), 3).tolist() == np.argsort(ranks, axis=1)[:, :3].tolist()


def test_signature_of_a_text_longer_than_a_block():
    text = "".join(random.Random(3).choices("abcde ", k=3 * order_minhash._BLOCK + 1))
    k, size, sketches = 5, 3, 7
    codes = order_minhash.kmer_codes(text, k)
    grams = [text[i : i + k] for i in range(len(text))]
    assert len({(g, c) for g, c in zip(grams, codes.tolist(), strict=True)}) == len(set(grams)) == len(set(codes.tolist()))
    mixed = order_minhash._mixed
    numbered = (mixed(codes + order_minhash.occurrences(codes)) >> np.uint64(32)).astype(np.uint32)
    want = []
    for factor in order_minhash._ORDERS[:sketches]:
        chosen = sorted(np.argsort(numbered * factor, kind="stable")[:size].tolist())
        value = np.zeros(1, np.uint64)
        for place in chosen:
            value = mixed(value * order_minhash._STEP + codes[place : place + 1])
        want.append(int(value[0] >> np.uint64(16)) & 0xFFFF)
    assert order_minhash.signature(text, sketches, k, size).tolist() == want


def likeness(spark, pairs):
    table = spark.createDataFrame(pairs, "a string, b string")
    a, b = (order_minhash.fingerprint(F.col(c)) for c in "ab")
    return [r[0] for r in table.select(a.alias("a"), b.alias("b")).select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()]


def test_likeness_falls_with_edits_and_notices_moved_passages(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(4000)]
    text = " ".join(rng.choices(words, k=2000))
    half = len(text) // 2
    other = " ".join(rng.choices(words, k=2000))
    found = likeness(
        spark,
        [(text, text), (text, text[:500] + "!" + text[500:]), (text, text[half:] + text[:half]), (text, text[:half] + other[half:]), (text, other), (None, ""), ("", "a")],
    )
    same, typo, moved, replaced, unrelated, empty, one = found
    assert same == empty == 1 and typo > 0.9 and 0.3 < moved < 0.7 and 0 < replaced < 0.3 and unrelated < 0.05 and one < 0.1


def test_fingerprints_keep_rows_and_columns(odd_docs):
    found = order_minhash.fingerprints(odd_docs)
    assert found.columns == [*odd_docs.columns, "fingerprint"]
    rows = {r.doc_id: r.fingerprint for r in found.collect()}
    # Documents 1 and 6 differ by four characters in 170,000, which no sketch notices.
    assert rows[9] == rows[7] == "0" * 256 and len(set(rows.values())) == 7 and found.count() == 10
    assert order_minhash.fingerprints(odd_docs.limit(0)).count() == 0
