"""Removal of repeated runs of lines, found by winnowing.

A run is ``run_lines`` lines, or fewer with ``long_chars`` characters together, so
a long line counts by itself and short common lines need neighbours. Lines that many
texts share by nature, such as closing brackets and blank lines, have too few characters
to make a run even together.

Of every run, the line with the smallest hash is selected (the first one on ties), and a
text keeps one fingerprint for each selected line, however many runs selected it. Equal
runs select the same line of theirs, so a repeated run always has a fingerprint that
occurs at two places. Only those places are joined, and from each the match is extended to
the runs before and after the line that selected it. Longer matches consist of runs that overlap.
Of a repeated run the first occurrence, by document id and line, stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table
from churnscope.session import materialized

RUN_LINES = 3
#: Lines of more than fifty words are never shorter.
LONG_CHARS = 100
#: Characters that every run has at least. Blank lines are never part of one.
MIN_CHARS = 40


def selected_lines(docs: DataFrame, id_col: str, text_col: str, run_lines: int, long_chars: int, min_chars: int) -> DataFrame:
    """(id, fingerprint, runs) for every line that is the minimum of a run; blanks around and inside lines don't count.

    ``runs`` holds (start, length, run) of the runs that selected the line: their first
    line, their length in lines and the hash of all their lines.
    """
    spaced = F.transform(F.split(F.coalesce(text_col, F.lit("")), "\n"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
    lines = F.transform(spaced, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("chars")))
    hashed = docs.select(F.col(id_col).alias("id"), lines.alias("lines")).select("id", F.col("lines.hash").alias("lines"), F.col("lines.chars").alias("chars"))
    runs = []
    for length in range(1, run_lines + 1):
        for before in range(length):
            places = range(-before, length - before)
            # Past either end of the text, get() is null and so is the condition.
            sizes = [f"get(chars, i + {k})" for k in places]
            needed = min_chars if length == run_lines else long_chars
            rules = [f"{' + '.join(sizes)} >= {needed}"]
            if length > 1:
                rules.append(f"least({', '.join(sizes)}) > 0")
            rules += [f"hash {'<' if k < 0 else '<='} get(lines, i + {k})" for k in places if k]
            run = f"struct(i - {before} as start, {length} as length, xxhash64(slice(lines, i - {before} + 1, {length})) as run)"
            runs.append(f"case when {' and '.join(rules)} then {run} end")
    selected = F.expr(f"filter(transform(lines, (hash, i) -> struct(hash as fingerprint, array_compact(array({', '.join(runs)})) as runs)), x -> size(x.runs) > 0)")
    return hashed.select("id", F.inline(selected))


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    run_lines: int = RUN_LINES,
    long_chars: int = LONG_CHARS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """(id, removed) for documents with later repeats; ``removed`` lists the line numbers, from 0, in order.

    What is joined to is written first: Spark then knows its size, and splits the
    places of a line or passage that a large part of the corpus shares.
    """
    selected = selected_lines(docs, id_col, text_col, run_lines, long_chars, min_chars)
    shared = materialized(selected.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"), "repeated_fingerprints")
    matched = materialized(selected.join(shared, "fingerprint").select("id", F.inline("runs")), "matched_runs")
    first = matched.groupBy("run").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
    later = matched.join(materialized(first.filter("times > 1"), "first_runs"), "run").filter("not (struct(id, start) <=> first)")
    covered = later.select("id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("line"))
    return covered.groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def without_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    run_lines: int = RUN_LINES,
    long_chars: int = LONG_CHARS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """(``id_col``, n_lines, n_removed, n_runs, kept_text) of every row of ``docs``.

    ``n_runs`` counts the stretches of removed lines. Null and empty texts have
    one empty line and lose nothing; texts without a run neither. Ids are
    expected to be unique: rows that share one lose the lines found in any of them.
    """
    removed = repeated_lines(docs, id_col, text_col, run_lines, long_chars, min_chars)
    joined = docs.select(id_col, F.split(F.coalesce(text_col, F.lit("")), "\n").alias("_lines")).join(removed, F.col(id_col) == F.col("id"), "left")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    return joined.withColumn("_gone", gone).select(
        id_col,
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_gone").cast("long").alias("n_removed"),
        F.expr("cast(size(filter(_gone, (x, i) -> i = 0 or _gone[greatest(i - 1, 0)] != x - 1)) as long)").alias("n_runs"),
        F.expr("case when size(_gone) = 0 then array_join(_lines, '\n') else array_join(filter(_lines, (x, i) -> not array_contains(_gone, i)), '\n') end").alias("kept_text"),
    )


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or an earlier place in it, already has."""
    return without_repeated_lines(load_table(spark, data_dir, "documents"))
