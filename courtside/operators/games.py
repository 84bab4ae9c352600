"""Current games: one row per GameID from a feed with repeats and corrections.

A feed row may arrive twice (identical copies) or be corrected later (same
``GameID``, later ``LoadedAt``).  The current row of a game is its row with
the latest ``LoadedAt``; it counts as a valid game when both scores are
present, the winner scored more and the two teams differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.tables import GAME_COLUMNS


def latest_rows(raw: DataFrame) -> DataFrame:
    """Keep each GameID's row with the latest LoadedAt.

    Rows equal in (GameID, LoadedAt) are copies, so any one of them is the
    current row.  ``row_number() = 1`` lets Spark insert a per-partition
    group limit before the shuffle, so at most one row per game and map task
    crosses the network.
    """
    w = Window.partitionBy("GameID").orderBy(F.col("LoadedAt").desc())
    return raw.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def invalid_reason(check_days: bool = False) -> Column:
    """Why a current row is not a usable game, or null when it is valid."""
    reason = (
        F.when(F.col("WScore").isNull() | F.col("LScore").isNull(), F.lit("null score"))
        .when(F.col("WScore") <= F.col("LScore"), F.lit("winner did not outscore loser"))
        .when(F.col("WTeamID") == F.col("LTeamID"), F.lit("team plays itself"))
    )
    if check_days:
        reason = reason.when(~F.col("DayNum").between(0, 132), F.lit("day outside regular season"))
    return reason


def is_valid_game(check_days: bool = False) -> Column:
    return invalid_reason(check_days).isNull()


def current_games(raw: DataFrame) -> DataFrame:
    """Current valid regular-season games, all columns, one row per GameID."""
    return latest_rows(raw).filter(is_valid_game())


def team_games(games: DataFrame, extra: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Two rows per game, one per team: ``TeamID, OppID, Won, Score, OppScore``.

    ``extra`` maps an output name to its (winner-row, loser-row) expressions.
    The expansion is a single ``inline(array(struct, struct))`` projection,
    so it is pipelined into the scan with no shuffle.
    """
    extra = extra or {}
    base = ["League", "Season", "DayNum", "GameID"]

    def side(team, opp, won, score, opp_score, pick):
        fields = [F.col(team).alias("TeamID"), F.col(opp).alias("OppID"), F.lit(won).alias("Won"),
                  F.col(score).alias("Score"), F.col(opp_score).alias("OppScore")]
        fields += [pick(v).alias(k) for k, v in extra.items()]
        return F.struct(*fields)

    w = side("WTeamID", "LTeamID", True, "WScore", "LScore", lambda v: v[0])
    l_ = side("LTeamID", "WTeamID", False, "LScore", "WScore", lambda v: v[1])
    return games.select(*base, F.inline(F.array(w, l_)))


__all__ = ["GAME_COLUMNS", "current_games", "invalid_reason", "is_valid_game",
           "latest_rows", "team_games"]
