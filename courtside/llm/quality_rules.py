"""Line-first cleaning with DataFrame functions only.

Each line is judged by itself: lines without any closing punctuation that read
like menus, symbol-ridden lines, shouted lines and licence or site boilerplate
go.  A document that loses too much of its text that way is rejected, as are
documents that are very short or repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import read_documents

SPACE_CLASS = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
#: Phrases of licence notices and web-site furniture, matched in lower case.
BOILERPLATE = ("licensed under", "all rights reserved", "terms of use", "terms of service", "privacy policy",
               "cookie policy", "use cookies", "enable javascript", "lorem ipsum", "sign up for", "log in to",
               "subscribe to our", "click here", "skip to content", "share on facebook")
#: Longer lines are prose that mentions such a phrase.
MAX_BOILERPLATE_WORDS = 30
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Symbols or doubled exclamation marks a line may hold for each ten words.
MAX_MARKS_PER_TEN_WORDS = 3
MAX_LOST_PERCENT = 40


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _computed_once(*values: Column) -> Column:
    """The values in one struct.

    Filters and projections above are not merged into a generator, so the
    values are worked out once a row, whatever uses them.
    """
    return F.explode_outer(F.array(F.struct(*values)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first time included."""
    n = F.size(words)

    def count(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: (F.get(windows, i + 1)["h"] == w["h"])
                         | (F.get(windows, i - 1)["h"] == w["h"]))
        return _let(F.sort_array(F.transform(again, lambda w: w["at"])), lambda at: F.aggregate(
            at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(x - s["last"], F.lit(3))).alias("n")),
            lambda s: s["n"]))

    hashes = F.transform(F.sequence(F.lit(0), n - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    return F.when(n < 4, 0).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(placed(h), count))))


def good_line(line: Column) -> Column:
    """Whether a line passes the rules; a blank line does."""
    words = F.regexp_count(line, F.lit(f"[^{SPACE_CLASS}]+"))
    marks = F.regexp_count(line, F.lit(SYMBOLS + "|!!"))
    shouted = (line == F.upper(line)) & (line != F.lower(line)) & (words >= 3)
    menu = ~line.rlike(r"[.!?:;,\"')\]。！？…»”]") & (words >= 3) & line.rlike(r"[|›»•·>/]")
    boilerplate = (words <= MAX_BOILERPLATE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~((marks * 10 > words * MAX_MARKS_PER_TEN_WORDS) | shouted | menu | boilerplate)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_quality``: the measures, the cleaned text and the verdict.

    A null or empty text has no words and is rejected.  Every row is judged by
    itself, so repeated rows get equal results and an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns]
    parts = docs.select(*own, _computed_once(
        F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE_CLASS}]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols")).alias("_parts"))
    words, lines = F.col("_parts.words"), F.col("_parts.lines")
    counted = parts.select(*own, _computed_once(
        F.size(words).alias("n"), F.char_length(F.array_join(words, "")).alias("chars"),
        F.col("_parts.symbols").alias("symbols"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup"),
        repeated_words(words).alias("rep"), F.char_length(F.array_join(lines, "\n")).alias("all"),
        F.array_join(F.filter(lines, good_line), "\n").alias("clean")).alias("_counts"))
    n, rep, every, clean = (F.col(f"_counts.{c}") for c in ("n", "rep", "all", "clean"))
    failed = (n < MIN_WORDS) | (rep * 100 > n * MAX_REPEATED_PERCENT)
    lost = (every - F.char_length(clean)) * 100 > every * MAX_LOST_PERCENT
    return counted.select(*own, F.struct(
        n.cast("long").alias("n_words"), F.col("_counts.chars").cast("long").alias("word_chars"),
        F.col("_counts.symbols").cast("long").alias("n_symbols"),
        F.col("_counts.dup").cast("long").alias("n_dup_lines"), rep.cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & ~lost).alias("kept"), clean.alias("clean_text")).alias("_quality"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed and blank lines; all other columns stay as they are."""
    rows = judged(docs).filter("_quality.kept")
    return rows.select(*[F.col("_quality.clean_text").alias("text") if c == "text" else F.col(f"`{c}`")
                         for c in docs.columns])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(read_documents(spark, folder)).select("doc_id", "_quality.*").drop("clean_text")
