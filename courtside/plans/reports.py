"""Report jobs over current games, tournaments, seeds, conferences and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import rankings, ratings, reports, seeds, team_stats
from courtside.plans.inputs import Inputs
from courtside.session import fresh_folder


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """All-time regular-season record of every pair of teams that met."""
    return reports.head_to_head_records(Inputs(spark, folder).games)


def home_away_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Season record per team at home, away and on neutral courts."""
    return reports.home_away_splits(Inputs(spark, folder).games)


def overtime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Overtime frequency per league-season."""
    return reports.overtime_summary(Inputs(spark, folder).games)


def rolling_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Win share of each team's last ten games after every game."""
    return reports.rolling_team_form(Inputs(spark, folder).games)


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest winning and losing streaks per team-season."""
    return reports.win_streaks(Inputs(spark, folder).games)


def top_elo_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 highest-rated teams of every league at each season's end."""
    return reports.top_rated(ratings.elo_ratings(Inputs(spark, folder).games), 25)


def league_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games, teams, scoring, margin and home edge per league-season."""
    return reports.league_season_summary(Inputs(spark, folder).games)


def strength_of_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Opponents' mean rating and win rate per team-season."""
    g = Inputs(spark, folder).games
    return reports.strength_of_schedule(g, ratings.elo_ratings(g), team_stats.team_season_stats(g))


def tourney_team_results(spark: SparkSession, folder: str) -> DataFrame:
    """How far each team went in each tournament."""
    return reports.tourney_team_results(Inputs(spark, folder).tourney)


def champion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Champion, runner-up, champion's seed and season record per tournament."""
    inp = Inputs(spark, folder)
    return reports.champion_history(inp.tourney, seeds.seed_numbers(inp.seeds),
                                    team_stats.team_season_stats(inp.games))


def seed_pairing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Tournament results by pair of seed lines."""
    inp = Inputs(spark, folder)
    return seeds.seed_pairing_history(inp.tourney, inp.seeds)


def seed_upset_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tournament games won by the worse seed line."""
    inp = Inputs(spark, folder)
    return seeds.seed_upset_rates(inp.tourney, inp.seeds)


def conference_tourney_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tournament wins and losses per conference and season."""
    inp = Inputs(spark, folder)
    return reports.conference_tourney_records(inp.tourney, inp.conferences)


def conference_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Conference-only standings per member."""
    inp = Inputs(spark, folder)
    return reports.conference_standings(inp.games, inp.conferences)


def box_score_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Box scores that contradict themselves, one row per broken rule."""
    return reports.box_score_anomalies(Inputs(spark, folder).games)


def game_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, corrections and invalid rows of the game feed per league-season."""
    return reports.game_duplicate_audit(Inputs(spark, folder).raw_games)


def late_arrival_report(spark: SparkSession, folder: str, flagged: str | None = None) -> DataFrame:
    """Arrival delays of game rows per league-season.

    Rows whose league-season has no calendar go to ``flagged``, or to a new folder
    below the checkpoint root, as their delay is unknown.
    """
    inp = Inputs(spark, folder)
    reports.rows_missing_calendar(inp.raw_games, inp.calendar).write.parquet(flagged or fresh_folder(spark, "no-calendar"))
    return reports.late_arrival_report(inp.raw_games, inp.calendar)


def margin_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile margins per league-season."""
    return reports.margin_quantiles_approx(Inputs(spark, folder).games)


def opponent_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct opponents per team."""
    return reports.opponent_count_approx(Inputs(spark, folder).games)


def stratified_game_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Reproducible one-percent sample of every league-season's games."""
    return reports.stratified_game_sample(Inputs(spark, folder).games, fraction, seed)


def ranking_system_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days and teams ranked by each system per league-season."""
    return rankings.ranking_system_coverage(Inputs(spark, folder).ordinals)


def ranking_movement(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last ranking change per team, system and season."""
    return rankings.ranking_movement(Inputs(spark, folder).ordinals)


def ranking_system_tourney_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often each system's final ranking picked tournament winners."""
    inp = Inputs(spark, folder)
    return rankings.ranking_system_tourney_accuracy(inp.ordinals, inp.tourney)


def ranking_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rank per team-season over all systems and days."""
    return rankings.ranking_median_approx(Inputs(spark, folder).ordinals)


def ranking_elo_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman agreement of ranking consensus and ratings per league-season."""
    inp = Inputs(spark, folder)
    return rankings.ranking_elo_agreement(rankings.ranking_consensus(inp.ordinals),
                                          ratings.elo_ratings(inp.games))


def elo_tourney_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-only win probability of every tournament game."""
    inp = Inputs(spark, folder)
    return ratings.rating_forecast(inp.tourney, ratings.elo_ratings(inp.games))


def elo_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Tournament log loss of ratings over a grid of k and home advantage."""
    inp = Inputs(spark, folder)
    return ratings.elo_parameter_search(inp.games, inp.tourney)


def conference_nonconference_split(spark: SparkSession, folder: str) -> DataFrame:
    """Record against the own conference and against other teams per conference listing."""
    inp = Inputs(spark, folder)
    return reports.conference_split(inp.games, inp.conferences)


def elo_rating_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each team's pre-game ratings within a season, from the rating log."""
    return reports.rating_volatility(ratings.elo_game_log(Inputs(spark, folder).games))
