"""Removal of passages that repeat across documents, by winnowing over line hashes.

A stretch is the shortest run of lines from some line on, or back from it, that holds a minimum
number of words. The smallest line hash in each stretch is its fingerprint, so any two copies of a
passage of that many words select the same fingerprints wherever they stand. Only stretches around a
fingerprint that occurs twice are compared further: the stretches that reach forwards and backwards
from every line cover a repeated passage from its first line to its last. The first copy stays, in
the order of ids and lines; later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.corpus import free_name, scan, text_of

#: A repeated passage goes if it has at least so many words.
MIN_WORDS = 50

SPACES = " \t\u00a0\u2002\u2003\u2009\u3000"
#: A letter of a script that is written without spaces, or a run of other visible characters.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{_UNSPACED}]|[^{SPACES}{_UNSPACED}]+"

_ROW = ["row_1", "row_2"]


def _keys(document: str, text: str) -> list:
    """Two hashes that name a row; rows equal in id and text share them."""
    return [F.xxhash64(f"`{document}`").alias("row_1"), F.xxhash64(text_of(text)).alias("row_2")]


def word_count(line: str) -> Column:
    """Words of a line without outer blanks; letters count where a script has no spaces.

    Such scripts take three bytes a letter, so lines with few bytes a letter are spared the slow search for them.
    """
    spaced = F.length(line) - F.length(F.translate(line, SPACES, "")) + 1
    found = F.regexp_count(line, F.lit(WORD))
    return F.when(2 * F.octet_length(line) > 3 * F.length(line), found).otherwise(spaced).cast("long")


def line_stretches(df: DataFrame, document: str, text: str, min_words: int) -> DataFrame:
    """Stretches of at least ``min_words`` words: their row, lines, hash and fingerprint."""
    lines = df.select(F.col(f"`{document}`").alias("document"), *_keys(document, text),
                      F.posexplode(F.split(text_of(text), "\n")).alias("line", "words"))
    lines = lines.withColumn("words", F.trim("words")).where("words != ''").select(
        "document", *_ROW, "line", F.xxhash64("words").alias("hash"),
        word_count("words").alias("words"))
    lines = lines.repartition(*_ROW).dropDuplicates([*_ROW, "line"])

    row = Window.partitionBy(*_ROW)
    lines = lines.withColumn("end", F.sum("words").over(row.orderBy("line"))) \
        .withColumn("start", F.col("end") - F.col("words"))
    one = F.struct("hash", "line", "start", "end")
    forwards = F.collect_list(one).over(row.orderBy("start").rangeBetween(0, min_words - 1))
    backwards = F.collect_list(one).over(row.orderBy("end").rangeBetween(1 - min_words, 0))
    ways = lines.select("document", *_ROW, forwards.alias("forwards"), backwards.alias("backwards"))
    found = ways.select("document", *_ROW, F.explode(F.array("forwards", "backwards")).alias("run"))
    first, last = F.element_at("run", 1), F.element_at("run", -1)
    return found.where(last["end"] - first["start"] >= min_words).select(
        "document", *_ROW, first["line"].alias("first"), last["line"].alias("last"),
        F.xxhash64(F.col("run.hash")).alias("stretch"), F.array_min("run").alias("fingerprint"))


def repeated_runs(df: DataFrame, document: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated passages: one row per row of ``df`` that has any, with its runs.

    A run is a (first, last) pair of line numbers from 0.
    """
    stretches = line_stretches(df, document, text, min_words).withColumn(
        "mark", F.col("fingerprint.hash"))
    place = F.struct(*_ROW, "fingerprint.line")
    marks = stretches.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where(
        "a != b").select("mark")
    near = stretches.join(marks, "mark", "left_semi").select(
        "document", *_ROW, "first", "last", "stretch")

    place = F.struct("document", *_ROW, "first", "last")
    kept = near.groupBy("stretch").agg(F.min(place).alias("kept"), F.max(place).alias("b")).where(
        "kept != b").select("stretch", "kept")
    # Within one document a later copy must not overlap the one that stays.
    later = near.join(kept, "stretch").where(
        (F.col("row_1") != F.col("kept.row_1")) | (F.col("row_2") != F.col("kept.row_2"))
        | (F.col("first") > F.col("kept.last"))).select(*_ROW, "first", "last")

    by_start = Window.partitionBy(*_ROW).orderBy("first", "last")
    before = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
    merged = later.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_start)) \
        .groupBy(*_ROW, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.groupBy(*_ROW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def drop_repeats(df: DataFrame, document: str = "doc_id", text: str = "text",
                 min_words: int = MIN_WORDS, removed: str = "lines_removed") -> DataFrame:
    """``df`` with later copies of repeated passages cut from ``text``, and how many lines went.

    Lines are compared without outer blanks; blank lines belong to no passage, but go with the lines
    around them. Null texts become empty ones. A text of nothing but later copies becomes empty. Rows
    equal in id and text count as one document and stay alike; rows that share an id but not the text
    are different documents. A null id comes first in the order. Passages of fewer words stay, however
    often they occur. An empty table gives an empty result, and a taken name a trailing underscore.
    """
    removed = free_name(df, removed)
    lines, runs = free_name(df, "lines"), free_name(df, "runs")
    keys = [free_name(df, key) for key in _ROW]
    found = repeated_runs(df, document, text, min_words).select(
        *[F.col(a).alias(b) for a, b in zip(_ROW, keys, strict=True)], F.col("runs").alias(runs))
    # The texts are the large side: hashing the runs spares sorting them.
    joined = df.withColumns(dict(zip(keys, _keys(document, text), strict=True))).join(
        found.hint("shuffle_hash"), keys, "left").withColumn(lines, F.split(text_of(text), "\n"))
    left = F.filter(lines, lambda _, i: ~F.exists(
        runs, lambda run: (i >= run["first"]) & (i <= run["last"])))
    gone = F.aggregate(runs, F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    cut = F.when(F.col(runs).isNull(), text_of(text)).otherwise(F.array_join(left, "\n"))
    return joined.select(*[cut.alias(c) if c == text else F.col(f"`{c}`") for c in df.columns],
                         F.coalesce(gone, F.lit(0)).alias(removed))


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of passages of fifty words or more."""
    documents = scan(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeats(documents)
