"""Past tournament teams that most resemble a team of the present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM_SEASON = ["League", "Season", "TeamID"]
PROFILE = ["AvgScore", "AvgDiff", "FGM", "FGM3", "FTA", "TO", "AvgScoreAllowed", "WinRate", "AvgOE", "AvgDE", "NetRating",
           "AvgTS_combined", "AvgRebRate_combined", "Elo"]


def standard_profiles(stats: DataFrame, elo: DataFrame) -> DataFrame:
    """``Profile`` of every team-season: its box-score means and rating, as ``in_deviations`` gives them."""
    return in_deviations(stats.join(elo, TEAM_SEASON), PROFILE)


def in_deviations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``Profile`` of every team-season: its values in standard deviations from the mean of its league and season.

    A value that hardly varies within the season is 0 for all its teams.
    """
    season = rows.groupBy("League", "Season").agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_spread_{c}") for c in columns])
    scaled = [F.when(F.col(f"_spread_{c}") < 1e-9, 0.0).otherwise((F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_spread_{c}"))
              for c in columns]
    return rows.join(season, ["League", "Season"]).select(*TEAM_SEASON, F.array(*scaled).alias("Profile"))


def comparable_teams(profiles: DataFrame, tourney: DataFrame, season: int, nearest: int = 10) -> DataFrame:
    """For each team of ``season``, the ``nearest`` earlier tournament teams of its league by distance of profiles.

    A past season's tournament teams travel as one row, and each team keeps only the
    nearest of them before seasons are brought together, so no row is made for a pair.
    Equally distant teams are ordered by later season, then lower id.
    """
    sides = F.inline(F.array(F.struct(F.col("WTeamID").alias("TeamID"), F.lit(1).alias("Won")),
                             F.struct(F.col("LTeamID").alias("TeamID"), F.lit(0).alias("Won"))))
    past = (tourney.filter(F.col("Season") < season).select("League", "Season", sides)
            .groupBy(*TEAM_SEASON).agg(F.sum("Won").alias("TourneyWins")))
    fields = (past.join(profiles, TEAM_SEASON).groupBy("League", F.col("Season").alias("LikeSeason"))
              .agg(F.collect_list(F.struct("TeamID", "Profile", "TourneyWins")).alias("_field")))

    def candidate(team):
        apart = F.zip_with("Profile", team["Profile"], lambda a, b: (a - b) * (a - b))
        return F.struct(F.sqrt(F.aggregate(apart, F.lit(0.0), lambda s, x: s + x)).alias("Distance"), (-F.col("LikeSeason")).alias("_order"),
                        team["TeamID"].alias("LikeTeamID"), team["TourneyWins"].alias("TourneyWins"))

    best = F.slice(F.array_sort(F.transform("_field", candidate)), 1, nearest)
    own = profiles.filter(F.col("Season") == season).select("League", "TeamID", "Profile")
    found = own.join(fields, "League").select("League", "TeamID", best.alias("_best")).groupBy("League", "TeamID").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("_best"))), 1, nearest).alias("_best"))
    return found.select("League", "TeamID", F.posexplode("_best").alias("_place", "_like")).select(
        "League", "TeamID", (F.col("_place") + 1).alias("Rank"), (-F.col("_like._order")).alias("LikeSeason"),
        "_like.LikeTeamID", "_like.Distance", "_like.TourneyWins")
