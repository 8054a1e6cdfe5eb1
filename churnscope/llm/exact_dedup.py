"""Exact deduplication with two Bloom-filter passes.

The first pass hashes every text to a few slots of a fixed-size filter and
keeps the slots that at least two rows hit. The second pass looks every text up
in it: a text with a slot of its own cannot be repeated and passes straight
through; only the others are grouped by their digest. The filter has a fixed
number of bits, so its broadcast is bounded; a table that overfills it sends
more rows through the shuffle but never changes the result.

Everything runs as DataFrame expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table, single_spaced

#: 2^26 bits: at most a million 64-bit words, about 8 MB of filter.
FILTER_BITS = 1 << 26
PROBES = 2

DIGEST = "_text_digest"
_SLOTS = "_filter_slots"
_REPEATED = "_maybe_repeated"


def _slots(text, bits: int):
    return [F.pmod(F.xxhash64(text, F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def repeated_slots(texts: DataFrame, text_col: str, bits: int) -> DataFrame:
    """First pass: the filter as (word, mask) rows, with a bit for each slot that several rows hit."""
    normal = single_spaced(F.col(text_col))
    hits = texts.select(F.explode(F.array(*_slots(normal, bits))).alias("slot")).groupBy("slot").count()
    return (
        hits.filter("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("mask"))
    )


def _flagged(docs: DataFrame, text_col: str, bits: int) -> DataFrame:
    """Second pass: ``docs`` with the digest of each text and whether it may be repeated."""
    words = repeated_slots(docs, text_col, bits)
    out = docs.withColumn(_SLOTS, F.array(*_slots(single_spaced(F.col(text_col)), bits)))
    flag = F.lit(True)
    for i in range(PROBES):
        slot = F.col(_SLOTS)[i]
        probe = words.select(F.col("word").alias(f"_word{i}"), F.col("mask").alias(f"_mask{i}"))
        # At most FILTER_BITS / 64 rows, whatever the size of the table.
        out = out.join(F.broadcast(probe), F.shiftright(slot, 6) == F.col(f"_word{i}"), "left")
        flag = flag & F.expr(f"coalesce(shiftright(_mask{i}, cast({_SLOTS}[{i}] & 63 as int)) & 1, 0) = 1")
    extra = [_SLOTS, *(f"{c}{i}" for i in range(PROBES) for c in ("_word", "_mask"))]
    digest = F.unhex(F.sha2(single_spaced(F.col(text_col)).cast("binary"), 256))
    return out.withColumn(_REPEATED, flag).drop(*extra).withColumn(DIGEST, digest)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """One decision per row of ``docs``: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after runs of white space become one space;
    null counts as empty, so null and empty texts form one group. The smallest
    id of a group stays. Rows that repeat an id with the same text carry the
    same decision. An empty table gives an empty result.
    """
    flagged = _flagged(docs.select(id_col, text_col), text_col, filter_bits).select(id_col, DIGEST, _REPEATED)
    single = flagged.filter(~F.col(_REPEATED)).select(id_col, DIGEST, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = flagged.filter(_REPEATED).select(id_col, DIGEST)
    groups = maybe.groupBy(DIGEST).agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (
        single.unionByName(maybe.join(groups, DIGEST).select(id_col, DIGEST, "keep_id", "group_size"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .withColumn("text_sha256", F.lower(F.hex(DIGEST)))
        .drop(DIGEST)
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest id, and all its columns.

    Rows whose text cannot be repeated are never shuffled. Of rows that share
    both text and id, one stays.
    """
    flagged = _flagged(docs, text_col, filter_bits)
    single = flagged.filter(~F.col(_REPEATED))
    maybe = flagged.filter(_REPEATED)
    keep = maybe.groupBy(DIGEST).agg(F.min(id_col).alias("_keep_id")).withColumnRenamed(DIGEST, "_keep_digest")
    first = (F.col(DIGEST) == F.col("_keep_digest")) & F.col(id_col).eqNullSafe(F.col("_keep_id"))
    survivors = maybe.join(keep, first, "left_semi").dropDuplicates([DIGEST])
    return single.unionByName(survivors).select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group size, surviving id and text digest of every document."""
    return exact_duplicates(load_table(spark, data_dir, "documents"))
