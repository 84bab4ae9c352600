"""Forecast jobs: state before each game, a whole season's forecast, bracket chances and schedule-adjusted comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import bracket, comparables, field, opponents, pairs, picks, pregame
from courtside.operators.ratings import elo_ratings
from courtside.operators.team_stats import team_season_stats
from courtside.plans.inputs import Inputs
from courtside.plans.matchups import stored_features
from courtside.plans.models import ROUNDS, STEP, submission_generation
from courtside.session import fresh_folder

TARGET_SEASON = 2026


def pregame_features(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' record, rating and published rank before every regular-season game."""
    inp = Inputs(spark, folder)
    return pregame.pregame_features(inp.stored_games(), inp.ordinals)


def regular_season_forecast(spark: SparkSession, folder: str, season: int = TARGET_SEASON) -> DataFrame:
    """Win probability of every regular-season game of ``season``, by a model of all earlier seasons."""
    inp = Inputs(spark, folder)
    known = inp.stored("pregame", lambda path: pregame.pregame_features(inp.stored_games(), inp.ordinals).write.parquet(path))
    return pregame.season_forecast(known, season)


def opponent_adjusted_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Attack and defence of every team-season, adjusted for the opponents faced."""
    return opponents.opponent_adjusted_efficiency(Inputs(spark, folder).games)


def common_opponent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' results against shared opponents and each other, for every matchup request."""
    inp = Inputs(spark, folder)
    requests = pairs.parse_matchup_ids(inp.numbered("matchup_requests"))
    return opponents.common_opponents(requests.select("RowSeq", "ID", "Season", "Team1", "Team2"), inp.games)


def bracket_simulation(spark: SparkSession, folder: str, season: int = TARGET_SEASON, rounds: int = ROUNDS, step: float = STEP,
                       output: str | None = None) -> DataFrame:
    """Each seeded team's chance to reach every round of the season's tournament and to win it.

    The predictions used go to ``<output>/predictions`` (CSV), and seeded teams without a
    place in the bracket to ``<output>/unplaced``; without ``output`` a new folder below the
    checkpoint root is taken.
    """
    inp = Inputs(spark, folder)
    path = output or fresh_folder(spark, "bracket-report")
    preds = pairs.parse_matchup_ids(submission_generation(spark, folder, rounds, step, output=f"{path}/predictions"))
    own = F.col("Season") == season
    slots, seeds = inp.table("tourney_slots").filter(own), inp.seeds.filter(own)
    chances = bracket.bracket_chances(slots, seeds, preds.filter(own))
    placed = chances.select("League", "TeamID").distinct()
    seeds.join(placed, ["League", "TeamID"], "left_anti").write.parquet(f"{path}/unplaced")
    return chances


def comparable_team_seasons(spark: SparkSession, folder: str, season: int = TARGET_SEASON) -> DataFrame:
    """The ten past tournament teams most like each team of ``season``, with the tournament games they won."""
    inp = Inputs(spark, folder)
    games = inp.stored_games()
    profiles = inp.stored("profiles", lambda path: comparables.standard_profiles(
        team_season_stats(games), elo_ratings(games)).write.parquet(path))
    return comparables.comparable_teams(profiles, inp.tourney, season)


def bracket_picks(spark: SparkSession, folder: str, season: int = TARGET_SEASON, output: str | None = None) -> DataFrame:
    """Every prediction file's best bracket for a pool, marked against the games played.

    The picks go to ``<output>/picks`` and each file's expected and earned points to
    ``<output>/points``; without ``output`` a new folder below the checkpoint root is taken.
    """
    inp = Inputs(spark, folder)
    path = output or fresh_folder(spark, "bracket-picks")
    picks.bracket_picks(inp.table("tourney_slots"), inp.seeds, inp.submissions, inp.tourney, season).write.parquet(f"{path}/picks")
    filled = spark.read.parquet(f"{path}/picks")
    picks.bracket_points(filled).write.parquet(f"{path}/points")
    return filled


def field_projection(spark: SparkSession, folder: str, season: int = 2020) -> DataFrame:
    """Which teams would be seeded in ``season``, and on which line, learned from the fields of all other seasons."""
    inp = Inputs(spark, folder)
    return field.project_field(stored_features(inp), inp.seeds, season)
