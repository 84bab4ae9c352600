"""Context features: conference strength and late-season form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import clip_lower
from courtside.operators.games import team_games

TEAM_KEY = ["League", "Season", "TeamID"]


def late_form(games: DataFrame, after_day: int = 100) -> DataFrame:
    """Share of each team's games won after ``after_day`` (strictly)."""
    late = team_games(games.filter(F.col("DayNum") > after_day))
    return (late.groupBy(*TEAM_KEY)
            .agg(F.count_if(F.col("Won")).alias("LateWins"),
                 F.count_if(~F.col("Won")).alias("LateLosses"))
            .withColumn("LateWinRate",
                        F.col("LateWins") / clip_lower(F.col("LateWins") + F.col("LateLosses"), 1)))


def conference_strength(elo: DataFrame, conferences: DataFrame) -> DataFrame:
    """Mean season-end rating per conference over its rated members.

    A team listed in two conferences counts in both; rated teams with no
    conference row belong to none.  Conference names compare exactly.
    """
    members = conferences.select(*TEAM_KEY, "ConfAbbrev")
    return (elo.join(members, TEAM_KEY)
            .groupBy("League", "Season", "ConfAbbrev")
            .agg(F.count(F.lit(1)).alias("Teams"), F.avg("Elo").alias("Conf_Avg_Elo")))


def context_features(conferences: DataFrame, strength: DataFrame, late: DataFrame) -> DataFrame:
    """One row per conference membership row with its two context features.

    A conference with no rated member gives 0 strength, a team with no late
    game 0 late form; a team without a membership row gets no row at all.
    """
    return (conferences.select(*TEAM_KEY, "ConfAbbrev")
            .join(strength.select("League", "Season", "ConfAbbrev", "Conf_Avg_Elo"),
                  ["League", "Season", "ConfAbbrev"], "left")
            .join(late.select(*TEAM_KEY, "LateWinRate"), TEAM_KEY, "left")
            .select(*TEAM_KEY, "ConfAbbrev",
                    F.coalesce("Conf_Avg_Elo", F.lit(0.0)).alias("Conf_Avg_Elo"),
                    F.coalesce("LateWinRate", F.lit(0.0)).alias("LateWinRate")))
