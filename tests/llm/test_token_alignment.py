"""Token alignment against whole texts encoded one by one and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnscope.llm import token_alignment


def brute_force(texts):
    left_path, right_path = token_alignment.vocabulary_paths()
    left, right = Tokenizer.from_file(left_path), SentencePieceProcessor(model_file=right_path)
    left.encode_special_tokens = True
    letters = {letter: b for b, letter in enumerate(token_alignment.byte_letters())}
    counts, found = Counter(), []
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            found.append(None)
            continue
        assert b"".join(a_bytes) == (" " + text).encode()
        a_ends = {len(b"".join(a_bytes[: i + 1])): i for i in range(len(a))}
        b_ends = {len(b"".join(b_bytes[: i + 1])): i for i in range(len(b))}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(",".join(map(str, a[i : a_ends[end] + 1])) + "|" + ",".join(map(str, b[j : b_ends[end] + 1])))
            i, j = a_ends[end] + 1, b_ends[end] + 1
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [
        (0, 0, 0, 0, 0, 0, "")
        if f is None
        else (f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest())
        for f in found
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["tokenizer", "Größe", "don't", "漢字", "🙂", "<s>", "<|endoftext|>", "\t", "\r\n", " ", "\n", "\n\n", "x" * 90, "été", "1234", ");", "\xa0", " ", "\0"]
    made = ["".join(rng.choice(words) + rng.choice(["", " ", " ", "  ", "\n"]) for _ in range(rng.randint(1, 30))) for _ in range(80)]
    # A text with the sign that the right vocabulary writes for a space isn't given back.
    return [*made, None, "", " ", "  ", "\n", "a▁b", "same text", "same text", "same text"]


@pytest.mark.parametrize("small", [True, False])
def test_alignment_matches_brute_force(spark, texts, small, monkeypatch):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    if small:  # several runs in a task and several merging passes
        monkeypatch.setattr(token_alignment, "RUN_LINKS", 50)
    found = token_alignment.aligned(table, fan_in=2 if small else token_alignment.FAN_IN).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(brute_force(texts)))


def test_odd_rows_and_empty_tables(odd_docs):
    found = token_alignment.aligned(odd_docs).collect()
    assert len(found) == 10 and {r.doc_id for r in found if not r.n_a} == {7, 9}
    assert token_alignment.aligned(odd_docs.limit(0)).count() == 0


def test_best_partners_include_ties():
    pairs, links = np.array([3, 4, 10, 12, 19]), np.array([5, 5, 1, 2, 1])
    assert token_alignment.best_partners(pairs, links, 10).tolist() == [True, True, False, True, False]


def test_pairs_are_bounded_by_the_vocabularies(texts):
    aligner = token_alignment.load_aligner(*token_alignment.vocabulary_paths())
    assert os.path.isabs(token_alignment.vocabulary_paths()[0])
    for found in aligner.align(texts):
        for pair in np.frombuffer(found[1], np.int64).tolist() if found else ():
            right, left = divmod(pair, len(aligner.left_sizes))
            size = min(aligner.left_sizes[left], aligner.right_sizes[right])
            letters = {letter: b for b, letter in enumerate(token_alignment.byte_letters())}
            data = bytes(letters[c] for c in aligner.left.id_to_token(left))
            assert data[-size:] == aligner.right_bytes[right][-size:]
