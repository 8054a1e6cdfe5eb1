"""Spelling variants against a search that builds every edit of every word."""

import random
import re
from collections import Counter

import pytest

from churnscope.llm import spelling_variants


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    letters = {c for w in counts for c in w}
    near = {}
    for w in counts:
        cut = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}
        near[w] = sorted((edits & set(counts)) - {w}, key=lambda x: (-counts[x], x))
    form = {w: x[0] for w, x in near.items() if x and counts[x[0]] >= 2 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None)
    return out


@pytest.mark.parametrize("max_blocks", [1, spelling_variants.MAX_BLOCKS])
def test_variants_match_brute_force(spark, max_blocks):
    # One block for each length is overfull: more edits reach the join, the result stays the same.
    rng = random.Random(5)
    words = {"".join(rng.choices("aabcéÉ", k=rng.randint(5, 8))) for _ in range(400)} | {"zzzzz", "zzzzzz", "zzzzzzz", "x" * 3000, "x" * 3001}
    counts = {w: rng.choice([3, 5, 9, 20, 50, 50]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.spelling_variants(table, max_blocks=max_blocks).collect()
    assert len(found) == len(counts) and {r.word: tuple(r) for r in found} == brute_force(counts)


def test_words_are_counted_in_whole_texts(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(spelling_variants, "_FLUSH_WORDS", 2)
    texts = ["Straße straßE ÉTUDE étude don't_stop", None, "", "42 " * 50 + "longest longest" + "word" * 5000, "Straße"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    found = {r.word: r.n for r in spelling_variants.word_counts(table).collect()}
    want = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]{5,}", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    assert found == want and found["straße"] == 3 and found["Étude"] == found["étude"] == 1
    assert {r.word for r in spelling_variants.corpus_variants(odd_docs, min_count=1).collect()} == {"three", "größe", "x" * 3000}


def test_forms_are_followed_to_the_last(spark):
    # A made-up chain in which every word is twice as frequent as the one before.
    chain = ["a" * i for i in range(5, 18)]
    table = spark.createDataFrame([(w, 3 * 2**i) for i, w in enumerate(chain)], "word string, n long")
    found = {r.word: r for r in spelling_variants.spelling_variants(table).collect()}
    assert {r.root for r in found.values()} == {chain[-1]} and found[chain[0]].form == chain[1] and found[chain[-1]].form is None
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0
