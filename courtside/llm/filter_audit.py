"""How filters interact: what each removes in every order, and what only it would catch.

One pass over the texts marks the documents that fail each of four rules.  A
document also fails when its whole text already stands in a document with a smaller
id: a semi-join of the table with itself on hash, exact text and smaller id finds
those.  All failures of a document make one combination of bits, and the counts of
these combinations, at most 32 for each source, answer every question about orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import blocks, mix, range_hashes, texts_of, utf8_buffer, word_bounds
from courtside.session import fresh_folder

#: Too few words; too few different ones; too many capitals; any symbol; text of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DIFFERENT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

_ALL = (1 << len(FILTERS)) - 1
_COPY = 1 << FILTERS.index("E")
_SYMBOLS = np.isin(np.arange(256), list(SYMBOLS))


def failed_rules(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first four filters that each text fails, as bits."""
    texts = len(offsets) - 1
    starts, ends = word_bounds(data, offsets)
    words = np.diff(np.searchsorted(starts, offsets))
    row = np.repeat(np.arange(texts), words)
    _, first = np.unique(range_hashes(data, starts, ends) ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)
    different = np.bincount(row[first], minlength=texts)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))

    capitals, symbols = count((data >= 65) & (data <= 90)), count(_SYMBOLS[data])
    characters = np.diff(offsets) - count((data & 0xC0) == 0x80)
    failures = (words < MIN_WORDS, 100 * different < MIN_DIFFERENT_PERCENT * words,
                100 * capitals > MAX_CAPITALS_PERCENT * characters, symbols > 0)
    return sum(f.astype(np.int32) << i for i, f in enumerate(failures))


def _judged(docs: DataFrame) -> DataFrame:
    """``part``, ``doc_id``, ``hash`` and ``failures`` of the first four filters for every row."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            bits = pa.array(failed_rules(*utf8_buffer(block.column("text"))), pa.int32())
            yield pa.record_batch([*map(block.column, ("part", "doc_id", "hash")), bits], ["part", "doc_id", "hash", "failures"])

    return docs.mapInArrow(judge, "part string, doc_id long, hash long, failures int")


def _later_copies(docs: DataFrame, judged: DataFrame, folder: str) -> DataFrame:
    """``part``, ``doc_id`` and ``hash`` of rows whose whole text a smaller id has too."""
    again = judged.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    shared = texts_of(docs, again, ["hash"])
    # The smallest id of each text stands for all that have it, so a hot text has one row on this side.
    shared.groupBy("hash", "text").agg(F.min("doc_id").alias("first")).write.parquet(folder)
    firsts = docs.sparkSession.read.parquet(folder)
    same = (shared["hash"] == firsts["hash"]) & (shared["text"] == firsts["text"]) & (firsts["first"] < shared["doc_id"])
    return shared.join(firsts, same, "left_semi").select("part", "doc_id", "hash")


def failure_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` (source) by ``failures``: their number ``n``, and how many are ``good`` and ``toxic``.

    A null text counts as empty and a null source as an empty name.  A null id is
    smaller than none and larger than none.  Repeated rows count each time.  Labels
    may repeat; a document is good or toxic when any of its labels says so.
    """
    spark, root = docs.sparkSession, fresh_folder(docs.sparkSession, "filters")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.coalesce("source", F.lit("")).alias("part"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("hash"), text.alias("text"))
    _judged(docs).write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    copies = _later_copies(docs, judged, f"{root}/firsts")
    marked = judged.withColumn("n", F.lit(1)).unionByName(
        copies.withColumns({"failures": F.lit(_COPY), "n": F.lit(0)}))
    each = marked.groupBy("doc_id", "part", "hash").agg(F.bit_or("failures").alias("failures"), F.sum("n").alias("n"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    count = lambda flag: F.coalesce(F.sum(F.when(F.col(flag) == 1, F.col("n"))), F.lit(0))
    return each.join(known, "doc_id", "left").groupBy("part", "failures").agg(
        F.sum("n").alias("n"), count("quality").alias("good"), count("toxic").alias("toxic"))


def order_effects(combinations: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``kept`` and ``removed`` are counts after and at the step; ``redundant`` fail the
    filter but were removed earlier; ``unique_fails`` fail no other; ``good_lost`` and
    ``toxic_lost`` are those removed at the step that have the label; ``shapley`` adds up what
    the filter removes over all orders.
    """
    passing = lambda value: F.array(*[
        F.sum(F.when(F.col("failures").bitwiseAND(mask) == 0, F.col(value)).otherwise(0)) for mask in range(_ALL + 1)])
    parts = combinations.groupBy("part").agg(*[passing(c).alias(c) for c in ("n", "good", "toxic")])
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = (parts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    bit = lambda letter: F.pow(F.lit(2), F.ascii(letter) - ord(FILTERS[0])).cast("int")
    letters = lambda n: F.aggregate(F.sequence(F.lit(0), n), F.lit(0), lambda s, i: s + F.when(
        i > 0, bit(F.substr("filter_order", i, F.lit(1)))).otherwise(0))
    steps = steps.withColumns({"before": letters(F.col("step") - 1), "after": letters(F.col("step"))})
    own = F.col("after") - F.col("before")
    left = lambda value, mask: F.get(F.col(value), mask)
    removed = lambda value: left(value, F.col("before")) - left(value, F.col("after"))
    fails = left("n", F.lit(0)) - left("n", own)
    found = steps.select(
        "part", "filter_order", "step", own.alias("own"), left("n", F.col("after")).alias("kept"), removed("n").alias("removed"),
        (fails - removed("n")).alias("redundant"), (left("n", _ALL - own) - left("n", F.lit(_ALL))).alias("unique_fails"),
        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"))
    totals = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return found.join(totals, ["part", "own"]).drop("own")


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of all filters in all orders on the documents table, for each source."""
    table = lambda name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return order_effects(failure_combinations(table("documents"), table("labels")))
