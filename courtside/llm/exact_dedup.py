"""Exact duplicates, safe against texts that fill a large share of the corpus.

Texts count as equal when they are identical without their white space.  A
Misra-Gries summary finds the digests that occur very often.  Their winners are
computed with a partial aggregate and broadcast, so those rows never meet in one
task; all other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import read_documents
from courtside.session import fresh_folder

#: Counters of a summary; also the most digests that are broadcast.
COUNTERS = 1024


def digested(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_digest`` (SHA-256 of the text without white space) and ``_chars`` (its code points).

    A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    packed = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return docs.withColumns({"_digest": F.sha2(packed.cast("binary"), 256), "_chars": F.char_length(text)})


def frequent_values(df: DataFrame, column: str, counters: int = COUNTERS) -> list[str]:
    """At most ``counters`` values, among them every one in more than 2 / ``counters`` of all rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}
        for batch in batches:
            for pair in batch.column(0).value_counts().to_pylist():
                held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
            if len(held) > counters:
                spare = sorted(held.values(), reverse=True)[counters]
                held = {v: n - spare for v, n in held.items() if n > spare}
        yield pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], [column, "n"])

    summaries = df.select(column).mapInArrow(summarise, f"{column} string, n long")
    merged = summaries.groupBy(column).agg(F.sum("n").alias("n")).filter("n > 1")
    return [r[0] for r in merged.orderBy(F.desc("n"), column).limit(counters).collect()]


def duplicate_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``, ``same_rows`` and ``keep_chars``.  The longest original
    text stays (it has ``keep_chars`` code points), then the smallest ``doc_id`` (nulls
    last).  When a row is repeated with its ``doc_id``, exactly one of the repeats is
    ``kept``, and ``same_rows`` tells how many there are.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "digests")
    (digested(docs.select("doc_id", "text"))
     .select("doc_id", "_digest", "_chars", F.monotonically_increasing_id().alias("_row")).write.parquet(path))
    rows = spark.read.parquet(path)

    order = F.struct((-F.col("_chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id",
                     F.col("_row").alias("row"))
    one_id = rows.groupBy("_digest", "_chars", "doc_id").agg(F.min("_row").alias("_row"),
                                                             F.count(F.lit(1)).alias("same"))
    winners = lambda ids: ids.groupBy("_digest").agg(
        F.min(F.struct(*[order[c].alias(c) for c in ("chars", "no_id", "doc_id", "row")], "same")).alias("first"),
        F.sum("same").alias("group_size"))

    frequent = spark.createDataFrame([(v,) for v in frequent_values(rows, "_digest", counters)], "_digest string")
    frequent = F.broadcast(frequent)
    often = rows.join(F.broadcast(winners(one_id.join(frequent, "_digest", "left_semi"))), "_digest")
    rest = rows.join(frequent, "_digest", "left_anti")
    rest = rest.join(winners(one_id.join(frequent, "_digest", "left_anti")), "_digest")
    return often.unionByName(rest).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("first.row")).alias("kept"), F.col("_digest").alias("text_sha256"),
        F.col("first.same").alias("same_rows"), (-F.col("first.chars")).alias("keep_chars"))


def drop_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = (duplicate_groups(docs, counters).filter("kept")
            .select(F.col("doc_id").alias("_keep"), F.col("text_sha256").alias("_sha"), "keep_chars", "same_rows"))
    rows = digested(docs)
    rows = rows.join(stay, rows["doc_id"].eqNullSafe(stay["_keep"]) & (rows["_digest"] == stay["_sha"])
                     & (rows["_chars"] == stay["keep_chars"]))
    once = rows.filter("same_rows = 1")
    repeated = rows.filter("same_rows > 1").dropDuplicates(["doc_id", "_digest"])
    return once.unionByName(repeated).select(*[rows[f"`{c}`"] for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return duplicate_groups(read_documents(spark, folder)).drop("same_rows", "keep_chars")
