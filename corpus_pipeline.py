"""From raw documents to token ids: the stages that clean a training corpus, in order.

Each stage takes the documents that the one before it kept, and the folder with
the other tables. Its result is written to the shared folder and read again, so
a lost executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import byte_bpe, decontamination, exact_dedup, simhash, toxicity
from churnscope.llm.text import load_table
from churnscope.session import materialized


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labels doesn't take for toxic."""
    weights = toxicity.fit(toxicity.training_rows(docs, load_table(spark, data_dir, "labels")))
    return toxicity.drop_toxic(docs, weights)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The kept documents with their byte-level BPE token ids."""
    return byte_bpe.encoded(docs).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
