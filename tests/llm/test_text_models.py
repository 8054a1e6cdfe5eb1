"""Page text, tokenizers, toxicity, language model, decontamination and the pipeline on small made-up rows."""

import base64
import os
import random
import time
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import byte_bpe, decontamination, html_text, token_files, toxicity
from churnscope.llm.text import SPLIT_PATTERN
from churnscope.session import new_output_dir

ARTICLE = "This is the text of an article that was written for the test, and it has the words that prose has in it. " * 3


def test_main_text_leaves_out_what_surrounds_the_article():
    page = f"""<html><title>T</title><body><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>{ARTICLE}</p></div>
    <article><h1>A &amp; B</h1><p>{ARTICLE}<br>More&nbsp;of <b>i</b>t.</p><script>var t="</p>";</script><p>Short.</p>
    <div id=comments><p>{ARTICLE}</p></div></article><aside>{ARTICLE}</aside><form><p>{ARTICLE}</p></form><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == f"A & B\n\n{ARTICLE}More of it.\n\nShort."
    plain = f"<div><a href=a>One</a> <a href=b>Two</a></div><h2>Head</h2><p>{ARTICLE}</p><p>Short.</p><div><a href=c>All the links</a></div>"
    assert html_text.main_text(plain) == f"Head\n\n{ARTICLE.strip()}\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p><!-- x") == ""


def test_main_text_of_pages_with_layout_names_and_other_languages():
    for page in ('<body class="no-sidebar"><p>{}</p></body>', '<article class="post comments"><p>{}</p></article>', '<div class="site has-sidebar"><p>{}</p></div>'):
        assert html_text.main_text(page.format(ARTICLE)) == ARTICLE.strip()
    polish = "Wczoraj wieczorem dzieci poszły nad rzekę, gdzie łowiły ryby przy starym moście i słuchały ptaków. " * 3
    page = f"<nav><a href=/>Start</a></nav><div><p>{polish}</p></div><div><a href=a>{polish}</a></div><div class=sidebar><p>{polish}</p></div>"
    assert html_text.main_text(page) == polish.strip()


def test_main_text_keeps_what_only_looks_like_surroundings():
    for page in ('<section id="related-work"><p>{}</p></section>', '<div class="social-history"><p>{}</p></div>', "<svg/><p>{}</p>", '<math alttext="a>b"/><p>{}</p><svg></svg>'):
        assert html_text.main_text(page.format(ARTICLE)) == ARTICLE.strip()
    assert html_text.main_text(f"<article><p>{ARTICLE}</p><p>© marks a copyright.</p></article><p>© x</p>").endswith("\n\n© marks a copyright.")
    for gone in ('<p class="advert">{}</p>', "<p hidden>{}</p>", '<div class="site-footer"><p>{}</p></div>', '<ul id="commentList"><li>{}</ul>', "<svg><text>{}</text></svg>"):
        assert html_text.main_text(f"<p>{ARTICLE}</p>{gone.format(ARTICLE)}<p>{ARTICLE}</p>") == f"{ARTICLE.strip()}\n\n{ARTICLE.strip()}"


def test_unclosed_containers_take_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert html_text.main_text("<div>a" * depth + f"<p>{ARTICLE}</p>").endswith(ARTICLE.strip())
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(0.01, seconds(4000))


def test_bpe_matches_the_reference_tokenizer(odd_docs):
    import tiktoken

    with open(byte_bpe.vocabulary_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choice(" \n\t\x01\x85ab'sT1²½é漢🙂_-.!") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 3000, "thetionthe" * 40, "  x  "] + [r.text or "" for r in odd_docs.collect()]
    bpe = byte_bpe.load_bpe(byte_bpe.vocabulary_path())
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    assert byte_bpe.round_trip(odd_docs).filter("doc_id = 9").first().n_tokens == 0


def test_token_files_hold_every_document_in_order(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    folder = new_output_dir(spark, "token_test")
    files = token_files.write_token_files(odd_docs, folder)
    start = 0
    got = sorted(token_files.read_token_files(spark, folder, files).collect(), key=lambda r: r.start)
    for row, doc in zip(got, sorted(odd_docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_output_dir(spark, "token_test")
    assert token_files.read_token_files(spark, empty, token_files.write_token_files(odd_docs.limit(0), empty)).count() == 0


def test_boundaries_can_be_selected_one_by_one():
    for values in ([], [0], [0, 0, 5], np.sort(np.random.default_rng(1).integers(0, 10**6, 2000))):
        coded = token_files.EliasFano.encode(np.array(values, np.int64))
        assert coded.values().tolist() == [coded.select(i) for i in range(len(values))] == list(values)


def labelled(spark, n=600):
    """Texts made up of invented words; those with one of two marker words are labelled toxic."""
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("a", "e", "ilo", "onu")]
    docs = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(40)]
        if i % 5 == 0:
            text[rng.randrange(40)] = rng.choice(["zurk,", "Vrox"])
        docs.append((i, " ".join(text), int(i % 5 == 0)))
    return spark.createDataFrame(docs, "doc_id long, text string, toxic int")


def test_toxicity_separates_held_out_texts(spark, odd_docs):
    docs = labelled(spark)
    weights = toxicity.fit(toxicity.training_rows(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").filter("doc_id < 400")))
    scored = docs.filter("doc_id >= 400").select("toxic", toxicity.toxicity_score(F.col("text"), weights).alias("score")).collect()
    assert np.mean([(r.score >= toxicity.CUTOFF) == r.toxic for r in scored]) > 0.95
    odd = odd_docs.select(toxicity.toxicity_score(F.col("text"), weights).alias("s")).collect()
    assert len(odd) == 10 and all(0 <= r.s <= 1 for r in odd)


def test_without_labels_nothing_is_toxic(odd_docs):
    clashing = odd_docs.withColumn("label", F.lit("x")).withColumn("toxic", F.lit(1))
    none = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    weights = toxicity.fit(toxicity.training_rows(clashing, none))
    assert toxicity.drop_toxic(clashing, weights).count() == 10
    assert toxicity.training_rows(clashing, odd_docs.select("doc_id", F.lit(1).alias("toxic")).distinct()).count() == 10


def test_decontamination_finds_new_parameters_but_not_mixed_ones(spark, odd_docs):
    question = "A train leaves at {} km per hour from {} to Rome and {} more wagons follow it."
    docs = [(1, "Before. " + question.format(5, "Paris", 5) + " After."), (2, "So. " + question.format(7, "Berlin", 7)), (3, "So. " + question.format(7, "Berlin", 9))]
    bench = spark.createDataFrame([(10, question.format(5, "Paris", 5)), (11, None), (12, "a b"), (13, "")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_slots) for r in found) == [(1, 10, 0), (2, 10, 2)]
    assert decontamination.drop_contaminated(odd_docs, bench).count() == 10


def test_decontamination_takes_names_that_start_a_sentence(spark):
    problem = "{0} has {1} apples. {0} gives {2} {3} apples. How many apples does {0} have now?"
    docs = [(1, problem.format("Bob", 15, "Lisa", 7)), (2, "So: " + problem.format("Bob", 4, "Lisa", 4))]
    bench = [(10, problem.format("Tom", 12, "Anna", 5))]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 10, 1.0, 4), (2, 10, 1.0, 4)]


def test_items_with_few_words_besides_placeholders_match_word_for_word(spark):
    numbers, german = "31 41 59 26 53 58", "Der Vater gibt dem Sohn das Buch."
    docs = [(1, "Scores: 1 2 3 4 5 6 7 8 9 10"), (2, f"Pi has {numbers} in it."), (3, "Die Mutter gibt dem Kind das Brot."), (4, f"Er sagt: {german}")]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(10, numbers), (11, german)], "item_id long, text string")
    )
    assert sorted(map(tuple, found.collect())) == [(2, 10, 1.0, 0), (4, 11, 1.0, 0)]


def test_decontamination_finds_short_items(spark):
    docs = [(1, "Question\nWhat is the capital of France?"), (2, "Question\nName the capital of France."), (3, "So who wrote\nHamlet? He did."), (4, "Who wrote it? Hamlet."), (5, "")]
    bench = [(10, "What is the capital of France?"), (11, "Name the capital of France."), (12, "Who wrote Hamlet?"), (13, ""), (14, "?")]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 10, 1.0, 0), (2, 11, 1.0, 0), (3, 12, 1.0, 0)]


def test_pipeline_keeps_one_clean_copy(spark):
    toxic = labelled(spark)
    folder = new_output_dir(spark, "corpus")
    clean = toxic.filter("toxic = 0").select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    leak = spark.createDataFrame([(5000, "Some words. The question asks how many of the grey birds sit on that wire.")], "doc_id long, text string")
    toxic.select("doc_id", "text").union(clean).union(leak).write.parquet(f"{folder}/documents.parquet")
    toxic.select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "The question asks how many of the grey birds sit on that wire.")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    want = {r.doc_id for r in toxic.filter("toxic = 0").collect()}
    assert len(kept ^ want) < 10 and max(kept) < 1000
