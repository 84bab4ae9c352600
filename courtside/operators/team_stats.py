"""Season box-score profile per team.

The profile keeps a team's wins and losses apart: scoring, margin, shooting
and efficiency means over games **won**, and the team's own figures over
games **lost** (reported under ``*_allowed`` / ``TO_forced`` names).  A mean
over no games is 0, so unbeaten teams have loss means 0 and winless teams win
means 0.

All of it is one expansion of each game into a winner row and a loser row
and one ``groupBy`` with conditional aggregates: one scan and one shuffle
with map-side partial aggregation, instead of two aggregates and a full
outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import nonzero
from courtside.operators.efficiency import with_efficiency
from courtside.operators.games import team_games

TEAM_KEY = ["League", "Season", "TeamID"]

WIN_MEANS = ["AvgScore", "AvgDiff", "FGM", "FGM3", "FTA", "TO", "AvgOE", "AvgTS", "AvgRebRate", "AvgDE"]
LOSS_MEANS = ["AvgScoreAllowed", "FGM_allowed", "FGM3_allowed", "FTA_allowed", "TO_forced",
              "AvgTS_loss", "AvgRebRate_loss"]

STATS_COLUMNS = (TEAM_KEY + ["Wins", "Losses", "Games"] + WIN_MEANS + LOSS_MEANS
                 + ["WinRate", "NetRating", "AvgTS_combined", "AvgRebRate_combined"])


def team_season_stats(games: DataFrame) -> DataFrame:
    """One row per (League, Season, TeamID) that played a game in ``games``."""
    eff = with_efficiency(games)
    tg = team_games(eff, extra={
        "Margin": (F.col("PointDiff"), -F.col("PointDiff")),
        "FGM": (F.col("WFGM"), F.col("LFGM")),
        "FGM3": (F.col("WFGM3"), F.col("LFGM3")),
        "FTA": (F.col("WFTA"), F.col("LFTA")),
        "TOs": (F.col("WTO"), F.col("LTO")),
        "OE": (F.col("W_OE"), F.col("L_OE")),
        "OppOE": (F.col("L_OE"), F.col("W_OE")),
        "TS": (F.col("W_TS"), F.col("L_TS")),
        "Reb": (F.col("W_RebRate"), F.col("L_RebRate")),
    })

    def won_mean(c, name):
        return F.coalesce(F.avg(F.when(F.col("Won"), F.col(c))), F.lit(0.0)).alias(name)

    def lost_mean(c, name):
        return F.coalesce(F.avg(F.when(~F.col("Won"), F.col(c))), F.lit(0.0)).alias(name)

    agg = tg.groupBy(*TEAM_KEY).agg(
        F.count_if(F.col("Won")).alias("Wins"),
        F.count_if(~F.col("Won")).alias("Losses"),
        won_mean("Score", "AvgScore"), won_mean("Margin", "AvgDiff"), won_mean("FGM", "FGM"),
        won_mean("FGM3", "FGM3"), won_mean("FTA", "FTA"), won_mean("TOs", "TO"),
        won_mean("OE", "AvgOE"), won_mean("TS", "AvgTS"), won_mean("Reb", "AvgRebRate"),
        won_mean("OppOE", "AvgDE"),
        lost_mean("Score", "AvgScoreAllowed"), lost_mean("FGM", "FGM_allowed"),
        lost_mean("FGM3", "FGM3_allowed"), lost_mean("FTA", "FTA_allowed"),
        lost_mean("TOs", "TO_forced"), lost_mean("TS", "AvgTS_loss"),
        lost_mean("Reb", "AvgRebRate_loss"),
    )
    games_n = F.col("Wins") + F.col("Losses")
    return agg.select(
        *TEAM_KEY, "Wins", "Losses", games_n.alias("Games"), *WIN_MEANS, *LOSS_MEANS,
        (F.col("Wins") / nonzero(games_n)).alias("WinRate"),
        (F.col("AvgOE") - F.col("AvgDE")).alias("NetRating"),
        ((F.col("AvgTS") * F.col("Wins") + F.col("AvgTS_loss") * F.col("Losses"))
         / nonzero(games_n)).alias("AvgTS_combined"),
        ((F.col("AvgRebRate") * F.col("Wins") + F.col("AvgRebRate_loss") * F.col("Losses"))
         / nonzero(games_n)).alias("AvgRebRate_combined"),
    )
