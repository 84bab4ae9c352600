"""Connected components of a graph of document ids, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import fresh_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the edges (``a``, ``b``).

    Each round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones too, until nothing changes; the number of rounds grows
    with the logarithm of the longest path.  Minima are pre-aggregated, and each
    round is stored below the checkpoint folder.
    """
    spark = edges.sparkSession
    root = fresh_folder(spark, "components")
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    mark, number = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        small.select("e.*").filter("u <> v").distinct().write.parquet(f"{root}/{number}")
        edges = spark.read.parquet(f"{root}/{number}")
        found = tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if found == mark:
            break
        mark, number = found, number + 1
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
