"""Ingesting the game feed into a clean games table, and merging new rows into it.

The stored form is the *current-row table*: each GameID's latest row (valid
or not) with a ``Reason`` column that is null for valid games, partitioned by
League and Season, or by Season alone where many leagues change at once.  The clean table is its valid rows.  Keeping the invalid
latest rows makes a merge order-independent and idempotent: merging is "latest
LoadedAt wins", whatever arrives when and however often.

A merge reads and rewrites only the league-seasons of its rows and of the stored
versions of their games; all other partitions keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.games import invalid_reason, is_valid_game, latest_rows
from courtside.operators.tables import in_partitions, read_partitions, replace_partitions
from courtside.sources.tables import GAME_COLUMNS

PARTITIONS = ["League", "Season"]


def current_rows(raw: DataFrame) -> DataFrame:
    """Latest row per GameID with its validity ``Reason``."""
    return latest_rows(raw.select(*GAME_COLUMNS)).withColumn("Reason", invalid_reason(check_days=True))


def clean_games(current: DataFrame) -> DataFrame:
    """Valid current games with exactly the feed's columns."""
    return current.filter(F.col("Reason").isNull()).select(*GAME_COLUMNS)


def rated_games(current: DataFrame) -> DataFrame:
    """Valid current games of any day: the rule that ratings and features go by."""
    return current.filter(is_valid_game()).select(*GAME_COLUMNS)


def quarantined(current: DataFrame) -> DataFrame:
    """Invalid current rows with the reason they were rejected."""
    return current.filter(F.col("Reason").isNotNull()).select(*GAME_COLUMNS, "Reason")


def feed_counts(raw: DataFrame) -> DataFrame:
    """Per league-season: rows, games, exact repeats and superseded versions of the feed.

    Rows equal in (GameID, LoadedAt) are copies, so a distinct version is a
    distinct (GameID, LoadedAt) pair.
    """
    versions = raw.groupBy("League", "Season", "GameID", "LoadedAt").agg(F.count(F.lit(1)).alias("_n"))
    per_game = versions.groupBy("League", "Season", "GameID").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_game.groupBy("League", "Season").agg(
        F.sum("_rows").alias("Rows"), F.count(F.lit(1)).alias("Games"),
        F.sum(F.col("_rows") - F.col("_versions")).alias("Repeated"),
        F.sum(F.col("_versions") - 1).alias("Superseded"))


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_games(raw: DataFrame) -> IngestResult:
    """Clean current games, quarantined invalid latest rows, and feed counts (all lazy)."""
    cur = current_rows(raw)
    return IngestResult(clean_games(cur), quarantined(cur), feed_counts(raw))


def write_current_table(raw: DataFrame, path: str, stored_by: Sequence[str] = PARTITIONS, touched: DataFrame | None = None) -> None:
    """Write the current-row table of ``raw`` to the new folder ``path``; ``touched`` has its league-seasons, if known."""
    replace_partitions(raw.sparkSession, current_rows(raw), path, stored_by, touched)


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path).select(*GAME_COLUMNS, "Reason")


def touched_seasons(batch: DataFrame, current: DataFrame) -> DataFrame:
    """League-seasons that a merge of ``batch`` changes: those of its rows and of their stored versions."""
    ids = batch.select(F.col("GameID").alias("_id")).distinct()
    old = current.join(ids, F.col("GameID").eqNullSafe(F.col("_id")), "left_semi")
    return batch.select(*PARTITIONS).union(old.select(*PARTITIONS)).distinct()


def merge_into_current_table(spark: SparkSession, batch: DataFrame, path: str, touched: DataFrame | None = None,
                             stored_by: Sequence[str] = PARTITIONS) -> None:
    """Merge feed rows into the stored current-row table.

    A batch row replaces the stored row of its GameID when its LoadedAt is
    later; a game whose newest row is invalid leaves the clean table.
    Replaying a batch gives the same table.  ``touched`` has the batch's
    ``touched_seasons`` if they are already stored.  ``stored_by`` names the
    columns that the table was written by.
    """
    current = read_current_table(spark, path)
    if touched is None:
        touched = touched_seasons(batch, current).checkpoint(eager=True)
    stored = in_partitions(current, touched, stored_by).select(*GAME_COLUMNS)
    replace_partitions(spark, current_rows(stored.unionByName(batch.select(*GAME_COLUMNS))), path, stored_by, touched)
