"""Row numbering over many partitions, and samples of small league-seasons."""

from pyspark.sql import functions as F

from courtside.operators.predictions import dense_positions
from courtside.operators.reports import stratified_game_sample


def test_positions_are_dense_and_in_order(spark):
    rows = spark.range(150_000).select(((F.col("id") * 7919) % 150_001 * 3).alias("key")).repartition(7)
    numbered = dense_positions(rows, "key")
    assert numbered.count() == 150_000
    back = numbered.agg(F.min("Position"), F.max("Position"), F.count_distinct("Position")).first()
    assert tuple(back) == (1, 150_000, 150_000)
    later = numbered.alias("a").join(numbered.alias("b"), F.expr("b.Position = a.Position + 1"))
    assert later.filter("b.key <= a.key").count() == 0


def test_every_league_season_has_a_sampled_game(spark):
    games = spark.range(3000).selectExpr(
        "id AS GameID", "'L' AS League", "cast(id / 30 AS int) AS Season", "1 AS DayNum", "1 AS WTeamID",
        "2 AS WScore", "2 AS LTeamID", "1 AS LScore")
    for seed in range(3):
        assert stratified_game_sample(games, 0.0001, seed).select("Season").distinct().count() == 100
