"""Feed jobs: ingest, merge, resumable ratings and the incrementally refreshed feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ingest as I
from courtside.operators import ratings
from courtside.operators.tables import read_partitions, replace_partitions
from courtside.plans.inputs import Inputs
from courtside.session import fresh_folder

DEFAULT_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _before(ts: dt.datetime):
    return F.col("LoadedAt") < F.lit(ts)


def game_results_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean table of current valid games; invalid latest rows go to a quarantine table.

    Writes ``clean``, ``quarantine`` and ``counts`` below ``output`` (a new
    folder below the checkpoint root when not given) and returns the clean
    table as written.
    """
    inp = Inputs(spark, folder)
    out = output or fresh_folder(spark, "ingest")
    I.write_current_table(inp.raw_games, f"{out}/current")
    cur = I.read_current_table(spark, f"{out}/current")
    I.quarantined(cur).write.parquet(f"{out}/quarantine")
    I.feed_counts(inp.raw_games).write.parquet(f"{out}/counts")
    I.clean_games(cur).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def game_results_upsert(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                        replay: bool = True) -> DataFrame:
    """Clean table built from rows before ``cutoff``, then merged with the rows at or after it.

    With ``replay`` the batch is merged a second time, which must change nothing.
    """
    raw = Inputs(spark, folder).raw_games
    path = fresh_folder(spark, "games-current")
    I.write_current_table(raw.filter(_before(cutoff)), path)
    batch = raw.filter(~_before(cutoff))
    I.merge_into_current_table(spark, batch, path)
    if replay:
        I.merge_into_current_table(spark, batch, path)
    return I.clean_games(I.read_current_table(spark, path))


def elo_checkpoint_resume(spark: SparkSession, folder: str, stops: tuple = (2008, 2015)) -> DataFrame:
    """Season-end ratings computed in runs that stop after each season in ``stops`` and resume.

    Every run reads the saved state, continues after each league's last
    stored season and saves its own seasons; the final table equals a single
    full run.
    """
    games = Inputs(spark, folder).stored_games()
    state_dir = fresh_folder(spark, "elo-state")
    for stop in stops:
        ratings.elo_ratings_resumable(games, state_dir, stop_after_season=stop)
    return ratings.elo_ratings_resumable(games, state_dir)


def _features_for(games: DataFrame, seeds: DataFrame, conferences: DataFrame, ordinals: DataFrame,
                  elo: DataFrame, scope: DataFrame | None) -> DataFrame:
    """Feature rows of the league-seasons in ``scope`` (all when None)."""
    from courtside.operators.features import team_feature_table

    def only(df):
        return df if scope is None else df.join(scope, ["League", "Season"], "left_semi")
    return team_feature_table(only(games), only(seeds), only(conferences), only(ordinals), elo=only(elo))


REFRESH_COLUMNS = ["League", "Season", "TeamID", "Wins", "Losses", "WinRate", "NetRating", "Seed", "Elo",
                   "Conf_Avg_Elo", "LateWinRate", "OrdinalRank_mean"]


def feature_table_incremental_refresh(spark: SparkSession, folder: str,
                                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Feature table stored from rows before ``cutoff``, then refreshed with the rows after it.

    Only league-seasons the new rows touch are rewritten, plus - because
    ratings carry - every later season of the same leagues; ratings resume
    from the stored season-end state before the first touched season.
    Everything else stays as stored.
    """
    inp = Inputs(spark, folder)
    raw = inp.raw_games
    root = fresh_folder(spark, "feature-store")
    cur_path, elo_path, feat_path = f"{root}/current", f"{root}/elo", f"{root}/features"

    # Initial build from the rows before the cutoff.
    I.write_current_table(raw.filter(_before(cutoff)), cur_path)
    games0 = I.rated_games(I.read_current_table(spark, cur_path))
    replace_partitions(spark, ratings.elo_ratings(games0), elo_path, I.PARTITIONS)
    replace_partitions(spark, _features_for(games0, inp.seeds, inp.conferences, inp.ordinals,
                                            read_partitions(spark, elo_path), None), feat_path, I.PARTITIONS)

    # The batch: find the league-seasons it touches (new and replaced versions).
    batch = raw.filter(~_before(cutoff))
    touched = I.touched_seasons(batch, I.read_current_table(spark, cur_path)).checkpoint(eager=True)
    first = touched.groupBy("League").agg(F.min("Season").alias("FirstSeason")).checkpoint(eager=True)
    I.merge_into_current_table(spark, batch, cur_path)
    games = I.rated_games(I.read_current_table(spark, cur_path))

    # Ratings: resume each touched league from its stored state before the first touched season.
    state = ratings.last_stored_season(read_partitions(spark, elo_path), before=first)
    later = games.join(first, "League").filter(F.col("Season") >= F.col("FirstSeason")).drop("FirstSeason")
    replace_partitions(spark, ratings.elo_ratings(later, state=state), elo_path, I.PARTITIONS, touched)

    # Features of every league-season from the first touched season on, per touched league.
    scope = later.select("League", "Season").distinct().checkpoint(eager=True)
    replace_partitions(spark, _features_for(games, inp.seeds, inp.conferences, inp.ordinals,
                                            read_partitions(spark, elo_path), scope), feat_path, I.PARTITIONS, touched)
    return read_partitions(spark, feat_path).select(*REFRESH_COLUMNS)
