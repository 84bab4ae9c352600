"""Feature jobs: per-game efficiency up to the full team feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import context, efficiency, features, point_in_time, ratings, rankings, seeds, team_stats
from courtside.plans.inputs import Inputs
from courtside.session import fresh_folder


def game_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Possessions, efficiency, true shooting and rebound share of every current game."""
    return efficiency.game_efficiency(Inputs(spark, folder).games)


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Season box-score profile per team, wins and losses kept apart."""
    return team_stats.team_season_stats(Inputs(spark, folder).games)


def seed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric seed line of every seed row."""
    return seeds.seed_numbers(Inputs(spark, folder).seeds)


def late_form(spark: SparkSession, folder: str) -> DataFrame:
    """Share of games won after day 100 per team-season."""
    return context.late_form(Inputs(spark, folder).games)


def ranking_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, best and spread of ranks over each season's last 31 ranking days."""
    return rankings.ranking_consensus(Inputs(spark, folder).ordinals)


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Carried Elo ratings (k 20, home 100, start 1500) at each season's end."""
    return ratings.elo_ratings(Inputs(spark, folder).games)


def elo_ratings_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Carried Elo ratings with k 32, home 64 and start 1000."""
    return ratings.elo_ratings(Inputs(spark, folder).games, k=32.0, home_adv=64.0, init=1000.0)


def elo_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Game-by-game rating history with expectation and points moved."""
    return ratings.elo_game_log(Inputs(spark, folder).games)


def conference_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Mean season-end rating of each conference's rated members."""
    inp = Inputs(spark, folder)
    return context.conference_strength(ratings.elo_ratings(inp.games), inp.conferences)


def context_features(spark: SparkSession, folder: str) -> DataFrame:
    """Conference strength and late form per conference membership row."""
    inp = Inputs(spark, folder)
    strength = context.conference_strength(ratings.elo_ratings(inp.games), inp.conferences)
    return context.context_features(inp.conferences, strength, context.late_form(inp.games))


def membership_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Team-seasons listed more than once in the seed or conference table."""
    inp = Inputs(spark, folder)
    return features.membership_key_check(inp.seeds, inp.conferences)


def team_feature_build(spark: SparkSession, folder: str, output: str | None = None,
                       reject_duplicate_keys: bool = False) -> DataFrame:
    """Full per-team-season feature table with gap fills.

    The table is written to ``output``, or to a new folder below the checkpoint
    root, and returned as read back.
    ``reject_duplicate_keys``
    fails the build when a team-season has several seed or conference rows.
    """
    inp = Inputs(spark, folder)
    table = features.team_feature_table(inp.stored_games(), inp.seeds, inp.conferences, inp.ordinals,
                                        reject_duplicate_keys=reject_duplicate_keys)
    path = output or fresh_folder(spark, "feature-table")
    table.write.parquet(path)
    return spark.read.parquet(path)


def point_in_time_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The feature table as a forecaster could have built it when each season's tournament began.

    Training on it shows a model the same gaps that it meets when it forecasts.  The table
    is written to ``output``, or to a new folder below the checkpoint root, and returned as
    read back.
    """
    inp = Inputs(spark, folder)
    path = output or fresh_folder(spark, "point-in-time-table")
    point_in_time.features_as_seen(inp.raw_games, inp.calendar, inp.seeds, inp.conferences, inp.ordinals).write.parquet(path)
    return spark.read.parquet(path)
