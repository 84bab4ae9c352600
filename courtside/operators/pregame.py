"""What was known about both teams before each regular-season game.

Nothing from the game's own day or later enters a row: records, ratings and published
ranks are all as of the day before.  Rankings and games of a team become one stream of
changes, so its state before a day is a running sum over the season, and no ranking
row is ever paired with every later game.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import bound, venue_adjustment
from courtside.operators.ratings import elo_game_log

TEAM_SEASON = ["League", "Season", "TeamID"]
#: Rank of a team that no system has ranked yet.
UNRANKED = 175.0
TEAM_VALUES = ["Games", "WinRate", "AvgMargin", "Elo", "Rank"]
MODEL_INPUTS = ["Venue1"] + [f"{c}_{i}" for i in (1, 2) for c in TEAM_VALUES]


def rank_changes(ordinals: DataFrame) -> DataFrame:
    """Per team and ranking day: the change in the sum of all systems' latest ranks, and the systems that are new."""
    before = F.lag("OrdinalRank").over(Window.partitionBy(*TEAM_SEASON, "SystemName").orderBy("RankingDayNum"))
    changes = ordinals.repartition(*TEAM_SEASON).withColumn("_before", before)
    return (changes.groupBy(*TEAM_SEASON, F.col("RankingDayNum").alias("DayNum"))
            .agg(F.sum(F.col("OrdinalRank") - F.coalesce("_before", F.lit(0))).alias("Ranks"),
                 F.count_if(F.col("_before").isNull()).alias("Systems")))


def pregame_features(games: DataFrame, ordinals: DataFrame | None) -> DataFrame:
    """One row per current valid game, its teams ordered ``Team1 < Team2``, with both teams' state the day before.

    Without rankings every team counts as unranked.
    """
    log = elo_game_log(games).select("GameID", "EloW_before", "EloL_before")

    def side(team: str, opponent: str, won: bool, before: str):
        venue, margin = venue_adjustment("WLoc", 1.0).cast("int"), F.col("WScore") - F.col("LScore")
        return F.struct(F.col(team).alias("TeamID"), (F.col(team) < F.col(opponent)).alias("First"), F.lit(won).alias("Won"),
                        (venue if won else -venue).alias("Venue"), (margin if won else -margin).alias("Margin"),
                        F.col(before).alias("Before"))

    teams = games.join(log, "GameID").select("League", "Season", "DayNum", "GameID", F.inline(F.array(
        side("WTeamID", "LTeamID", True, "EloW_before"), side("LTeamID", "WTeamID", False, "EloL_before"))))
    if ordinals is not None:
        teams = teams.unionByName(rank_changes(ordinals), allowMissingColumns=True)
    else:
        teams = teams.withColumns({"Ranks": F.lit(None).cast("long"), "Systems": F.lit(None).cast("long")})
    earlier = Window.partitionBy(*TEAM_SEASON).orderBy("DayNum").rangeBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(*TEAM_SEASON, "DayNum")
    n, systems = F.count("GameID").over(earlier), F.coalesce(F.sum("Systems").over(earlier), F.lit(0))
    rate = lambda total: F.when(n > 0, F.sum(total).over(earlier) / n).otherwise(0.0)
    known = teams.select(
        "League", "Season", "DayNum", "GameID", "TeamID", "First", "Won", "Venue", n.alias("Games"),
        rate(F.col("Won").cast("int")).alias("WinRate"), rate("Margin").alias("AvgMargin"),
        # A team's rating before its first game of the day has seen no game of that day.
        F.min_by("Before", "GameID").over(same_day).alias("Elo"),
        F.when(systems > 0, F.sum("Ranks").over(earlier) / systems).otherwise(UNRANKED).alias("Rank")).filter("GameID IS NOT NULL")
    pick = lambda name, first: F.max(F.when(F.col("First") == first, F.col(name)))
    return known.groupBy("GameID", "League", "Season", "DayNum").agg(
        pick("TeamID", True).alias("Team1"), pick("TeamID", False).alias("Team2"), pick("Won", True).alias("Team1Won"),
        pick("Venue", True).alias("Venue1"),
        *[pick(c, i == 1).alias(f"{c}_{i}") for i in (1, 2) for c in TEAM_VALUES])


def fit_forecast(known: DataFrame) -> PipelineModel:
    """Logistic regression for ``Team1Won`` on the venue and both teams' values."""
    train = known.select(*MODEL_INPUTS, F.col("Team1Won").cast("double").alias("label"))
    stages = [VectorAssembler(inputCols=MODEL_INPUTS, outputCol="_inputs"),
              LogisticRegression(featuresCol="_inputs", regParam=1e-4, probabilityCol="_chances", rawPredictionCol="_raw",
                                 predictionCol="_label")]
    return Pipeline(stages=stages).fit(train)


def season_forecast(known: DataFrame, season: int) -> DataFrame:
    """Bounded probability that Team1 wins each game of ``season``, by a model of all earlier seasons' games.

    Without any earlier game every forecast is 0.5.
    """
    before, games = known.filter(F.col("Season") < season), known.filter(F.col("Season") == season)
    columns = ["GameID", "League", "DayNum", "Team1", "Team2"]
    if before.isEmpty():
        return games.select(*columns, F.lit(0.5).alias("Pred"))
    scored = fit_forecast(before).transform(games)
    return scored.select(*columns, bound(vector_to_array("_chances")[1], 0.025, 0.975).alias("Pred"))
