"""Mixing sources to target weights, with DataFrame functions only.

Each source should fill a share of the mixture by its weight, but no document may
be repeated more than a few times.  Targets follow from one small table with a row
per source.  A document is then taken as often as its source's rate says: the whole
part of the rate for certain, and once more with the fraction as its probability.
The draw is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.quality_rules import SPACE_CLASS
from courtside.operators.predictions import dense_positions
from courtside.session import fresh_folder

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Most copies of a document.
MOST_COPIES = 3
#: Draws tried for each source; the one whose total comes nearest to the target counts.
DRAWS = 64


def count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources are ordered by code point, null last.  All targets together are all
    sizes together.  A target above ``most`` times its source's size stops there and
    the excess goes to the others by weight, until none is above.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    ranked = dense_positions(totals, "unnamed", "source", name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    path = fresh_folder(spark, "sources")
    ranked.select("source", "source_size", weight.alias("weight")).write.parquet(path)
    sources = spark.read.parquet(path)
    most_words, level = F.col("source_size") * float(most), 0.0  # level: words for each unit of weight
    while True:
        full = most_words <= F.col("weight") * level
        left, open_weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, most_words)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or left / open_weight <= level:
            break
        level = left / open_weight
    return sources.select("source", "source_size", F.least(most_words, F.col("weight") * level).alias("target"))


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mixture takes each row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``.

    A null text has no words; documents without a source form a source of their own.
    Equal rows get the same number of copies.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    root = fresh_folder(spark, "mixture")
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select("doc_id", "source", count_words(text).alias("size"), F.xxhash64("doc_id", text).alias("mark"))
     .write.parquet(f"{root}/sizes"))
    sizes = spark.read.parquet(f"{root}/sizes")
    source_targets(sizes, weights, most).write.parquet(f"{root}/targets")
    targets = spark.read.parquet(f"{root}/targets")

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    same = lambda one, two: one["source"].eqNullSafe(two["source"])
    rated = lambda other: sizes.join(other, same(sizes, other)).drop(other["source"]).withColumn("rate", rate)
    taken = lambda draw: F.floor("rate") + (F.pmod(F.xxhash64("mark", draw), F.lit(1 << 30)) < F.col("rate") % 1 * (1 << 30)).cast("long")
    off = [F.abs(F.sum(F.col("size") * taken(F.lit(i))) - F.first("target")) for i in range(DRAWS)]
    tried = rated(targets).groupBy("source").agg(F.array(*off).alias("off"))
    tried.select("source", (F.array_position("off", F.array_min("off")) - 1).cast("int").alias("draw")).write.parquet(f"{root}/draws")
    draws = spark.read.parquet(f"{root}/draws")
    chosen = targets.join(draws, same(targets, draws)).drop(draws["source"])
    return rated(chosen).select("doc_id", "source", "size", "source_size", "target", taken(F.col("draw")).alias("copies"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mixture takes of every document."""
    rows = copies(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
