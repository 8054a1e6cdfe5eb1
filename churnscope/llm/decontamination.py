"""Benchmark decontamination that also catches re-parameterised questions.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Items that have few other words would fit any text of that shape,
so these are compared word for word instead. Five-word windows of the templates are hash-joined with those of
the benchmark. Where a document covers enough of an item's windows, each value
in the item's slots must stand for one value there, so the same question with
other numbers or names counts, and a chance mixture of slots doesn't.

Everything runs as DataFrame expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.text import load_table, single_spaced

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
#: Words that an item has besides placeholders before these may stand for something else in a document.
MIN_LITERALS = 8

#: Units of measure that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi miles meters metres kilometers kilometres mg g kg t lb lbs oz pounds grams kilograms ml l litres liters "
    "s sec seconds min minutes h hours days weeks months years kb mb gb tb hz khz mhz ghz w kw kwh v °c °f % percent $ € £ dollars euros cents"
).split()

#: Words that often start a sentence and are no names.
OPENERS = (
    "what which who whom whose when where why how if is are was were do does did can could should would has have had there this these those that "
    "wer wie wo wann warum welche welcher welches wieviel wenn quel quelle quels quelles qui quand comment combien pourquoi où "
    "qué cuál cuáles quién quiénes cuándo dónde cómo cuánto cuánta cuántos cuántas"
).split()

#: A benchmark with more windows than this is left to Spark's own choice of join instead of being broadcast.
BROADCAST_WINDOWS = 2_000_000


def _is_literal(word: Column) -> Column:
    """Whether a template's word is one, and no placeholder."""
    return (word != "") & ~word.rlike("[#{}]")


def words(text: Column) -> Column:
    """The words of a text as written, without the marks around them."""
    return F.split(F.regexp_replace(F.trim(single_spaced(text)), r"[^\p{L}\p{M}\p{N}%$€£° ]+", ""), " ")


def template_words(text: Column, at_starts: bool = True) -> Column:
    """The words of a text in lower case, with placeholders for numbers, names and units.

    A name is any capitalised word but OPENERS, so a word's template doesn't
    depend on what stands before it. Without ``at_starts`` only words after a
    letter, digit, comma or semicolon are names. Each word keeps its place, so
    the array lines up with ``words``.
    """
    before = "" if at_starts else r"(?<=[\p{L}\p{N},;] )"
    name = rf" {before}[^\p{{L}}\p{{M}}\p{{N}} ]*+(?=\p{{Lu}})(?!(?iu:{'|'.join(OPENERS)})(?![\p{{L}}\p{{M}}]))[^ ]*"
    out = F.ltrim(F.regexp_replace(F.concat(F.lit(" "), F.trim(single_spaced(text))), name, " {"))
    out = F.regexp_replace(F.lower(out), r"\p{N}+(?:[.,:/]\p{N}+)*", "#")
    units = "|".join(sorted((u.replace("$", r"\$") for u in UNITS), key=len, reverse=True))
    out = F.regexp_replace(out, rf"(?<=#)( ?)(?:{units})(?![^ .,;:!?)])", "$1}")
    return F.split(F.regexp_replace(out, r"[^\p{L}\p{M}%$€£°#{} ]+", ""), " ")


def literal_words(text: Column) -> Column:
    """The words of a text in lower case, without placeholders."""
    return F.transform(words(text), F.lower)


def _windows(table: DataFrame, text_col: str, size: int, template: Column) -> DataFrame:
    """``table`` with arrays words and template, and a row for each window: its place and hash."""
    parts = table.withColumns({"words": words(F.col(text_col)), "template": template}).drop(text_col)
    hashes = F.expr(f"transform(sequence(1, greatest(size(template) - {size - 1}, 1)), i -> xxhash64(slice(template, i, {size})))")
    return parts.select("*", F.posexplode(hashes).alias("place", "window"))


def _short_items(text: DataFrame, bench: DataFrame, size: int) -> DataFrame | None:
    """(_id, item_id) of documents with an item of fewer than ``size`` words, word for word; None if there is no such item."""
    literal = literal_words(F.col("_text"))
    items = bench.select("item_id", literal.alias("words")).filter(f"item_id is not null and size(words) < {size} and exists(words, w -> w != '')")
    lengths = [r[0] for r in items.select(F.size("words")).distinct().collect()]
    if not lengths:
        return None
    runs = ", ".join(
        f"transform(filter(sequence(1, size(words)), i -> i + {n - 1} <= size(words)), i -> xxhash64(slice(words, i, {n})))" for n in lengths
    )
    found = text.select("_id", literal.alias("words")).select("_id", F.explode(F.expr(f"array_distinct(concat({runs}))")).alias("run"))
    return found.join(items.select("item_id", F.xxhash64("words").alias("run")), "run").select("_id", "item_id").distinct()


def _covered(text: DataFrame, items: DataFrame, template: Column, size: int, min_coverage: float) -> DataFrame:
    """(_id, item_id, coverage, changed_slots) of documents that hold enough of an item's windows, with consistent slots."""
    # Windows of placeholders alone would meet every row of numbers; they neither match nor count.
    usable = F.exists(F.slice("template", F.col("place") + 1, F.lit(size)), _is_literal)
    items = items.filter(f"item_id is not null and size(template) >= {size}").filter(usable).select(
        "item_id",
        "window",
        F.col("place").alias("item_place"),
        F.size(F.collect_set("place").over(Window.partitionBy("item_id", F.size("template")))).alias("item_windows"),
        F.expr(f"slice(words, place + 1, {size})").alias("item_slots"),
        F.expr(f"slice(template, place + 1, {size})").alias("item_template"),
    )
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    hits = _windows(text, "_text", size, template).join(items, "window").select(
        "_id",
        "item_id",
        "item_windows",
        "item_place",
        (F.col("place") - F.col("item_place")).alias("shift"),
        F.expr(
            f"transform(filter(sequence(0, {size - 1}), i -> item_template[i] rlike '[#{{}}]'),"
            " i -> struct(lower(item_slots[i]) as item, lower(words[place + i]) as doc))"
        ).alias("slots"),
    )
    # An alignment has each place of the item once at most, so its sets are no longer than the item.
    aligned = hits.groupBy("_id", "item_id", "item_windows", "shift").agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    consistent = aligned.filter("size(array_distinct(slots.item)) = size(slots)").withColumn("changed", F.expr("size(filter(slots, s -> s.item != s.doc))"))
    return (
        consistent.select("_id", "item_id", "item_windows", "changed", F.explode("places").alias("place"))
        .groupBy("_id", "item_id", "item_windows")
        .agg(F.countDistinct("place").alias("found"), F.min("changed").alias("changed_slots"))
        .withColumn("coverage", F.col("found") / F.col("item_windows"))
        .filter(F.col("coverage") >= min_coverage)
        .select("_id", "item_id", "coverage", "changed_slots")
    )


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    min_coverage: float = MIN_COVERAGE,
    min_literals: int = MIN_LITERALS,
) -> DataFrame:
    """(``id_col``, item_id, coverage, changed_slots) for each document that holds a benchmark item.

    ``coverage`` is the share of the item's windows found in the document, and
    ``changed_slots`` the number of its distinct slot values that differ there:
    zero for a verbatim copy. An item that occurs several times, or with words
    inserted, is judged by each alignment whose slots are consistent. Items with
    fewer than ``min_literals`` words besides placeholders have no slots: all their
    words must be the same. Items of fewer words than a window must occur whole;
    null and empty texts match nothing. Rows that repeat an id count as one
    document; rows without an id are left out.
    """
    size = window_words
    text = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).filter("_id is not null")
    bench = benchmark.select("item_id", F.col("text").alias("_text")).dropDuplicates()
    template = template_words(F.col("_text"))
    rich = F.size(F.filter(template, _is_literal)) >= min_literals
    shaped, plain = bench.filter(rich), bench.filter(~rich)
    # The second form meets documents that go on in lower case where the item starts a sentence.
    forms = [_windows(shaped, "_text", size, t) for t in (template, template_words(F.col("_text"), at_starts=False))]
    found = _covered(text, forms[0].union(forms[1]).distinct(), template, size, min_coverage)
    literal = literal_words(F.col("_text"))
    if not plain.filter(F.size(literal) >= size).isEmpty():
        found = found.union(_covered(text, _windows(plain, "_text", size, literal), literal, size, min_coverage))
    short = _short_items(text, bench, size)
    if short is not None:
        found = found.union(short.select("_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(0).alias("changed_slots")))
    return found.withColumnRenamed("_id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    found = contaminated(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_leak_id")).distinct()
    return docs.join(found, F.col(id_col) == F.col("_leak_id"), "left_anti")


def contaminated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return contaminated(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
