"""Exact chances of every team in a single-elimination bracket.

Chances are carried up the slot tree one round at a time: a team wins a slot with its
chance to be there, times the chance of each possible opponent to be there and to lose.
Only teams that can meet in a slot are ever paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import fresh_folder

_TEAMS = "League string, Slot string, Round int, Side int, TeamID bigint, Seed string, Prob double"


def seed_holders(seeds: DataFrame) -> DataFrame:
    """``League``, ``Seed`` and ``TeamID`` of one season's seeds: only teams listed once, and the lowest id of several."""
    only = seeds.groupBy("League", "TeamID").agg(F.count(F.lit(1)).alias("_n"), F.first("Seed").alias("Seed")).filter("_n = 1")
    return only.groupBy("League", "Seed").agg(F.min("TeamID").alias("TeamID"))


def _winners(entrants: DataFrame, chances: DataFrame) -> DataFrame:
    """Chance of every entrant (a row with its ``Side`` of a slot) to win its slot."""
    other = entrants.select("League", "Slot", (1 - F.col("Side")).alias("Side"), F.col("TeamID").alias("_opp"), F.col("Prob").alias("_there"))
    pairs = entrants.join(other, ["League", "Slot", "Side"], "left")
    low, high = F.least("TeamID", "_opp"), F.greatest("TeamID", "_opp")
    lower_wins = F.coalesce("_p", F.lit(0.5))
    wins = F.when(F.col("TeamID") == low, lower_wins).otherwise(1 - lower_wins)
    known = pairs.withColumns({"_low": low, "_high": high}).join(chances.select("_low", "_high", "_p"), ["_low", "_high"], "left")
    return (known.groupBy("League", "Slot", "TeamID", "Seed", "Prob")
            .agg(F.coalesce(F.sum(F.col("_there") * wins), F.lit(0.0)).alias("_beat"),
                 F.coalesce(F.sum("_there"), F.lit(0.0)).alias("_met"))
            # A side that nobody can hold leaves the other one unopposed.
            .select("League", "Slot", "TeamID", "Seed", (F.col("Prob") * (F.col("_beat") + F.greatest(1 - F.col("_met"), F.lit(0.0)))).alias("Prob")))


def bracket_chances(slots: DataFrame, seeds: DataFrame, preds: DataFrame) -> DataFrame:
    """``League``, ``TeamID``, ``Round``, ``Seed`` and ``Prob``: each placed team's chance to reach each round of its path.

    ``slots`` and ``seeds`` are those of one season; ``preds`` has the chance ``Pred`` that
    ``Team1`` beats ``Team2`` for ids in rising order, and pairs without one are even.
    The round after a league's last one stands for the title.
    """
    spark, root = slots.sparkSession, fresh_folder(slots.sparkSession, "bracket")
    chances = preds.groupBy(F.col("Team1").alias("_low"), F.col("Team2").alias("_high")).agg(F.avg("Pred").alias("_p"))
    chances.write.parquet(f"{root}/chances")
    chances = spark.read.parquet(f"{root}/chances")
    sides = slots.select("League", "Slot", "Round", F.posexplode(F.array("StrongSeed", "WeakSeed")).alias("Side", "Source"))
    feeders = slots.select("League", F.col("Slot").alias("Source"))
    held = seed_holders(seeds).withColumnRenamed("Seed", "Source")
    (sides.join(feeders, ["League", "Source"], "left_anti").join(held, ["League", "Source"])
     .select("League", "Slot", "Round", "Side", "TeamID", F.col("Source").alias("Seed"), F.lit(1.0).alias("Prob"))
     .write.parquet(f"{root}/placed"))
    placed = spark.read.parquet(f"{root}/placed")
    winners = spark.createDataFrame([], "League string, Source string, TeamID bigint, Seed string, Prob double")
    entrants = spark.createDataFrame([], _TEAMS)
    for number in sorted(r[0] for r in slots.select("Round").distinct().collect()):
        own = F.col("Round") == number
        (sides.filter(own).join(winners, ["League", "Source"]).select(*placed.columns).unionByName(placed.filter(own))
         .write.parquet(f"{root}/entrants-{number}"))
        now = spark.read.parquet(f"{root}/entrants-{number}")
        _winners(now, chances).withColumnRenamed("Slot", "Source").write.parquet(f"{root}/winners-{number}")
        winners = winners.unionByName(spark.read.parquet(f"{root}/winners-{number}"))
        entrants = entrants.unionByName(now)
    last = slots.groupBy("League").agg(F.max("Round").alias("Round"))
    finals = slots.join(last, ["League", "Round"]).select("League", F.col("Slot").alias("Source"), (F.col("Round") + 1).alias("Round"))
    columns = ["League", "TeamID", "Round", "Seed", "Prob"]
    return entrants.select(*columns).unionByName(winners.join(finals, ["League", "Source"]).select(*columns))
