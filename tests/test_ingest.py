"""Feed jobs: each must agree with the plain batch computation it replaces."""

import datetime as dt
import pathlib

from courtside.operators import ingest as I
from courtside.plans import features as feat
from courtside.plans import features_sql
from courtside.plans import ingest as jobs
from courtside.plans import ingest_sql
from oracle import assert_same, duck

INGEST_SQL = ingest_sql.GAME_RESULTS_INGEST


def test_ingest_matches_sql(spark, odd):
    assert_same(jobs.game_results_ingest(spark, odd), duck(odd, INGEST_SQL))


def test_upsert_equals_ingest_and_is_idempotent(spark, odd):
    expected = duck(odd, INGEST_SQL)
    assert_same(jobs.game_results_upsert(spark, odd, replay=True), expected)
    late = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    assert_same(jobs.game_results_upsert(spark, odd, cutoff=late, replay=False), expected)


def test_merge_order_does_not_matter(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/game_results.parquet")
    newest_first = raw.filter("LoadedAt >= '2015-01-01'")
    oldest = raw.filter("LoadedAt < '2015-01-01'")
    path = f"{scratch}/current"
    I.write_current_table(newest_first, path)
    I.merge_into_current_table(spark, oldest, path)
    assert_same(I.clean_games(I.read_current_table(spark, path)), duck(odd, INGEST_SQL))


def test_checkpoint_resume_equals_full_run(spark, odd):
    assert_same(jobs.elo_checkpoint_resume(spark, odd, stops=(2005, 2011, 2019)),
                duck(odd, features_sql.ELO_RATINGS))


def test_incremental_refresh_equals_full_build(spark, odd):
    full = feat.team_feature_build(spark, odd).select(*jobs.REFRESH_COLUMNS)
    assert_same(jobs.feature_table_incremental_refresh(spark, odd), full.toPandas())


def test_merge_leaves_files_of_other_seasons_alone(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/game_results.parquet")
    path = f"{scratch}/current"
    I.write_current_table(raw, path)
    league, season = raw.filter("League is not null and Season is not null").select("League", "Season").first()
    files = lambda: {str(p) for p in pathlib.Path(path).rglob("*.parquet")}
    before = files()
    batch = raw.filter((raw.League == league) & (raw.Season == season))
    touched = {(r.League, r.Season) for r in I.touched_seasons(batch, I.read_current_table(spark, path)).collect()}
    I.merge_into_current_table(spark, batch, path)
    rewritten = {tuple(part.split("=")[1] for part in f.split("/")[-3:-1]) for f in before - files()}
    assert rewritten == {(lg, str(ss)) for lg, ss in touched}
