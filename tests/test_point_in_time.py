"""Features as known at each season's deadline: against SQL and their laws."""

import datetime as dt

from pyspark.sql import functions as F

from courtside.operators import point_in_time
from courtside.operators.features import team_feature_table
from courtside.operators.games import current_games
from courtside.plans import features, features_sql
from courtside.plans.inputs import Inputs
from oracle import assert_same, duck


def test_every_season_from_its_own_view(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(features.point_in_time_features(spark, folder), duck(folder, features_sql.POINT_IN_TIME_FEATURES))


def _table(inp, raw):
    return point_in_time.features_as_seen(raw, inp.calendar, inp.seeds, inp.conferences, inp.ordinals)


def test_rows_after_the_deadline_change_nothing(spark, odd):
    inp, season = Inputs(spark, odd), 2015
    deadlines = inp.calendar.filter(F.col("Season") == season).select("League", F.date_add("DayZero", 134).cast("timestamp").alias("_end"))
    late = F.col("LoadedAt") >= F.col("_end")
    raw = inp.raw_games.join(F.broadcast(deadlines.distinct()), "League")
    assert 0 < raw.filter(late).count() < raw.count()
    turned = raw.withColumns({"WTeamID": F.when(late, F.col("LTeamID")).otherwise(F.col("WTeamID")),
                              "LTeamID": F.when(late, F.col("WTeamID")).otherwise(F.col("LTeamID"))}).drop("_end")
    own = F.col("Season") == season
    assert_same(_table(inp, turned.select(*inp.raw_games.columns)).filter(own), _table(inp, inp.raw_games).filter(own).toPandas())


def test_without_late_rows_it_is_the_feature_table(spark, sf001):
    inp = Inputs(spark, sf001)
    early = current_games(inp.raw_games).withColumn("LoadedAt", F.lit(dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)))
    whole = team_feature_table(early, inp.seeds, inp.conferences, inp.ordinals)
    assert_same(_table(inp, early), whole.join(inp.calendar.select("League", "Season").distinct(), ["League", "Season"]).toPandas())
