"""Published rankings: consensus, coverage, movement and accuracy of rating systems.

``rank_ordinals`` is the largest table by rows.  Per-(League, Season) values
such as the last ranking day are computed as a small aggregate and joined
back (by broadcast, if its measured size allows or the join asks for it), never as a window
over all rows of a league-season, which would pull a hot league into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEAM_KEY = ["League", "Season", "TeamID"]


def ranking_consensus(ordinals: DataFrame, window_days: int = 30) -> DataFrame:
    """Mean, best and sample spread of each team's ranks over the season's last days.

    The window is the league-season's last ranking day (over all systems)
    minus ``window_days``, inclusive; rows are pooled with equal weight,
    repeated rows counted each time; a single row has spread 0.  The last days, one
    small row per league-season, go to every task, so that the rankings stay where they are.
    """
    last_day = ordinals.groupBy("League", "Season").agg(F.max("RankingDayNum").alias("_max"))
    kept = (ordinals.join(F.broadcast(last_day), ["League", "Season"])
            .filter(F.col("RankingDayNum") >= F.col("_max") - window_days))
    return (kept.groupBy(*TEAM_KEY)
            .agg(F.avg("OrdinalRank").alias("OrdinalRank_mean"),
                 F.min("OrdinalRank").cast("double").alias("OrdinalRank_min"),
                 F.coalesce(F.stddev_samp("OrdinalRank"), F.lit(0.0)).alias("OrdinalRank_std")))


def ranking_system_coverage(ordinals: DataFrame) -> DataFrame:
    """Rows, distinct days and teams, first and last day, and exact repeats per system-season."""
    key = ["League", "Season", "SystemName"]
    per_row = (ordinals.groupBy(*key, "RankingDayNum", "TeamID", "OrdinalRank")
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy(*key)
            .agg(F.sum("_n").alias("Rows"), F.count_distinct("RankingDayNum").alias("Days"),
                 F.count_distinct("TeamID").alias("Teams"), F.min("RankingDayNum").alias("FirstDay"),
                 F.max("RankingDayNum").alias("LastDay"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("ExactRepeats")))


def ranking_movement(ordinals: DataFrame) -> DataFrame:
    """Each team's first and last rank in each system and season, and the change."""
    key = ["League", "Season", "SystemName", "TeamID"]
    g = ordinals.groupBy(*key).agg(
        F.min_by(F.struct("RankingDayNum", "OrdinalRank"), "RankingDayNum").alias("_first"),
        F.max_by(F.struct("RankingDayNum", "OrdinalRank"), "RankingDayNum").alias("_last"),
        F.count_distinct("RankingDayNum").alias("Rankings"))
    return g.select(
        *key, F.col("_first.RankingDayNum").alias("FirstDay"), F.col("_last.RankingDayNum").alias("LastDay"),
        F.col("_first.OrdinalRank").alias("FirstRank"), F.col("_last.OrdinalRank").alias("LastRank"),
        (F.col("_first.OrdinalRank") - F.col("_last.OrdinalRank")).alias("Change"), "Rankings")


def final_rankings(ordinals: DataFrame) -> DataFrame:
    """Each system's rows on its own last ranking day of the season, repeats removed."""
    key = ["League", "Season", "SystemName"]
    last = ordinals.groupBy(*key).agg(F.max("RankingDayNum").alias("_last"))
    return (ordinals.join(last, key).filter(F.col("RankingDayNum") == F.col("_last"))
            .select(*key, "TeamID", "OrdinalRank").dropDuplicates())


def ranking_system_tourney_accuracy(ordinals: DataFrame, tourney: DataFrame) -> DataFrame:
    """How often a system's final ranking put the tournament winner ahead."""
    fin = final_rankings(ordinals)
    w = fin.select("League", "Season", "SystemName", F.col("TeamID").alias("WTeamID"),
                   F.col("OrdinalRank").alias("WRank"))
    l_ = fin.select("League", "Season", "SystemName", F.col("TeamID").alias("LTeamID"),
                    F.col("OrdinalRank").alias("LRank"))
    games = tourney.select("League", "Season", "GameID", "WTeamID", "LTeamID")
    g = games.join(w, ["League", "Season", "WTeamID"]).join(l_, ["League", "Season", "SystemName", "LTeamID"])
    return (g.groupBy("League", "Season", "SystemName")
            .agg(F.count(F.lit(1)).alias("Games"),
                 F.count_if(F.col("WRank") < F.col("LRank")).alias("Correct"),
                 F.count_if(F.col("WRank") == F.col("LRank")).alias("Tied"))
            .withColumn("Accuracy", F.col("Correct") / F.col("Games")))


def ranking_median_approx(ordinals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median rank per team-season (``percentile_approx``, mergeable sketches)."""
    return (ordinals.groupBy(*TEAM_KEY)
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.percentile_approx("OrdinalRank", 0.5, accuracy).alias("MedianRank")))


def _average_ranks(df: DataFrame, part: list[str], value: str, ascending: bool, name: str) -> DataFrame:
    """Rank of ``value`` within ``part`` with ties given the mean of their positions."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*part).orderBy(order)
    tie = Window.partitionBy(*part, value)
    return (df.withColumn("_pos", F.row_number().over(w))
            .withColumn(name, F.avg("_pos").over(tie)).drop("_pos"))


def ranking_elo_agreement(consensus: DataFrame, elo: DataFrame, min_teams: int = 3) -> DataFrame:
    """Spearman correlation of consensus rank and rating rank per league-season.

    Ranks are computed per league-season (a window over team rows: one row
    per team, bounded by the league's size), then Pearson correlation of the
    two rank columns is a plain aggregate.
    """
    part = ["League", "Season"]
    both = consensus.select(*TEAM_KEY, "OrdinalRank_mean").join(elo, TEAM_KEY)
    ranked = _average_ranks(both, part, "OrdinalRank_mean", True, "_r1")
    ranked = _average_ranks(ranked, part, "Elo", False, "_r2")
    return (ranked.groupBy(*part)
            .agg(F.count(F.lit(1)).alias("Teams"), F.corr("_r1", "_r2").alias("Spearman"),
                 F.stddev_pop("_r1").alias("_s1"), F.stddev_pop("_r2").alias("_s2"))
            .filter(F.col("Teams") >= min_teams)
            .select(*part, "Teams",
                    F.when((F.col("_s1") > 0) & (F.col("_s2") > 0), F.col("Spearman")).alias("Spearman")))
