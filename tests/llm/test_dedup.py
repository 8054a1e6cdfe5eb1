"""Exact, near and line deduplication, and repeated strings, against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from churnscope.llm import components, exact_dedup, line_dedup, repeated_strings, simhash


def test_exact_groups_match_brute_force(odd_docs):
    groups = {}
    for r in odd_docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    # A filter of 64 bits is overfull: more rows are compared, the result stays the same.
    for bits in (64, exact_dedup.FILTER_BITS):
        found = exact_dedup.exact_duplicates(odd_docs, filter_bits=bits)
        assert sorted(map(tuple, found.collect())) == want
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "The cat  sat\non the mat the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0
    assert simhash.fingerprint("ONE two") == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("shard_size", [8, 10_000])
def test_near_links_connect_all_close_fingerprints(spark, shard_size):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**64, 40, dtype=np.uint64)
    for _ in range(6):  # chains of small changes
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (len(values), 2), dtype=np.uint64), axis=1)
        values = np.unique(np.concatenate([values, values ^ flips]))[:: 1 if len(values) < 300 else 2]
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    want = simhash.join_roots(np.arange(len(values)), *np.nonzero(near))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long")
    links = simhash.near_links(table, shard_size=shard_size).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    a, b = (np.array([place[r[k]] for r in links], int) for k in (0, 1))
    assert (simhash.join_roots(np.arange(len(values)), a, b) == want).all()


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert {found[i] for i in (7, 8, 9)} == {7} and found[5] == found[3] == 3 and found[6] == found[1] == 1
    assert sorted({r.doc_id for r in simhash.drop_near_duplicates(odd_docs).collect()}) == [1, 2, 3, 4, 7]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {100: 99}


def test_repeated_strings_match_brute_force(spark, odd_docs):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [letters(150), letters(90), "ab" * 80]
    docs = {i: letters(rng.randint(0, 300)) + rng.choice(shared) + letters(rng.randint(0, 80)) + rng.choice(shared)[5:] for i in range(60)}
    size = 70
    seen = {}
    data = {i: t.encode() for i, t in docs.items()}
    for b in data.values():
        for k in range(len(b) - size + 1):
            seen[b[k : k + size]] = seen.get(b[k : k + size], 0) + 1
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    for r in repeated_strings.without_repeated_strings(table, length=size).collect():
        b = data[r.doc_id]
        gone = {k + j for k in range(len(b) - size + 1) if seen[b[k : k + size]] > 1 for j in range(size)}
        spans = sum(k - 1 not in gone for k in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(b), len(gone), spans, bytes(c for k, c in enumerate(b) if k not in gone))
    odd = {r.doc_id: r for r in repeated_strings.without_repeated_strings(odd_docs.dropDuplicates(["doc_id"])).collect()}
    assert odd[9].n_bytes == odd[7].n_removed == 0 and odd[4].n_removed == 3000
    assert repeated_strings.without_repeated_strings(odd_docs.limit(0)).count() == 0


def test_later_runs_of_lines_go(spark, odd_docs):
    docs = [(1, "a\nb\nc\nd"), (2, "x\nb\n c \nd\ny"), (3, "b\nc"), (4, "p\np\np\np\np"), (5, None)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_chars=1)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.n_runs, r.kept_text) for r in found.collect()}
    # The runs at lines 1 and 2 of document 4 repeat the one at line 0 and cover lines 1 to 4.
    assert got == {1: (4, 0, 0, "a\nb\nc\nd"), 2: (5, 3, 1, "x\ny"), 3: (2, 0, 0, "b\nc"), 4: (5, 4, 1, "p"), 5: (1, 0, 0, "")}
    assert line_dedup.without_repeated_lines(odd_docs).count() >= 10


def test_a_long_line_is_a_run_by_itself(spark):
    long, half = "word " * 51 + "end", "x" * 60
    docs = [(1, long), (2, f"a\n {long}\nb"), (3, long), (4, f"{half}\n{half}y\na"), (5, f"b\n{half}\n{half}y"), (6, f"{half}\nb"), (7, "a\nb")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in found.collect()}
    assert got == {1: (0, long), 2: (1, "a\nb"), 3: (1, ""), 4: (0, docs[3][1]), 5: (2, "b"), 6: (0, docs[5][1]), 7: (0, "a\nb")}


def test_brackets_and_blank_lines_stay(spark):
    # Made-up code and prose that share only lines which many texts have.
    passage = "first line of a passage\nsecond line of it\nthird line of it"
    docs = [(1, f"f(\n  )\n}}\n}}\n\n\n\n{passage}"), (2, "g(\n  )\n}\n}\n\n\n\nSecond paragraph."), (3, f"One.\n\n\n\nTwo.\n{passage}")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.kept_text for r in found.collect()} == {1: docs[0][1], 2: docs[1][1], 3: "One.\n\n\n\nTwo."}


def test_winnowed_lines_equal_a_comparison_of_all_runs(spark):
    # Made-up texts of few different lines, so that runs repeat, overlap and tie.
    rng = random.Random(3)
    words = ["", "}", "x = 1", "a line of thirty characters ok", "another line of forty characters or more", "long " * 21]
    docs = {i: "\n".join(rng.choices(words, k=rng.randint(1, 9))) for i in range(120)}
    first, gone = {}, {i: set() for i in docs}
    for i, text in docs.items():
        lines = [line.strip() for line in text.split("\n")]
        for start in range(len(lines)):
            for length in (1, 2, 3):
                run = tuple(lines[start : start + length])
                enough = 40 if length == 3 else 100
                if len(run) == length and all(run) and sum(map(len, run)) >= enough and first.setdefault(run, (i, start)) != (i, start):
                    gone[i].update(range(start, start + length))
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = {r.id: r.removed for r in line_dedup.repeated_lines(table).collect()}
    assert got == {i: sorted(lines) for i, lines in gone.items() if lines}
