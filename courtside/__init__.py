"""courtside: head-to-head competition analytics on Apache Spark.

The library turns game results, tournament seeds, conference membership and
published rankings into per-team season features, carried Elo ratings,
pairwise training sets and boosted-tree win probabilities, and it audits and
compares prediction files.  Every operator takes and returns Spark
DataFrames; the work runs as Spark jobs (scans, shuffles, aggregates, joins,
windows and, for the inherently sequential rating fold, a sorted Arrow fold).
"""

__version__ = "0.1.0"
