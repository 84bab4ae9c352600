"""Projecting a tournament's field for a season that has none published."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.comparables import TEAM_SEASON, in_deviations
from courtside.operators.features import FEATURE_TABLE_COLUMNS
from courtside.operators.seeds import seed_numbers

INPUTS = [c for c in FEATURE_TABLE_COLUMNS if c not in (*TEAM_SEASON, "Seed")]
#: Seed lines that a team may reach; the first one stands for any place in the field.
LEVELS = [float("inf"), 12.0, 8.0, 4.0]


def field_chances(features: DataFrame, lines: DataFrame, season: int) -> DataFrame:
    """``League``, ``TeamID`` and ``Chance`` to be seeded for each team of ``season``.

    One logistic regression learns from all other seasons with a field how likely a team
    is to be seeded at all, and to reach better lines: each team has a row for each level,
    and levels differ only in their constant.  Without any field to learn from, all are even.
    """
    teams = in_deviations(features.groupBy(*TEAM_SEASON).agg(*[F.avg(c).alias(c) for c in INPUTS]), INPUTS)
    inputs = lambda level: array_to_vector(F.concat("Profile", F.transform(
        F.sequence(F.lit(1), F.lit(len(LEVELS) - 1)), lambda i: (i == level).cast("double"))))
    own = teams.filter(F.col("Season") == season)
    others = lines.filter(F.col("Season") != season)
    train = (teams.join(others.select("League", "Season").distinct(), ["League", "Season"])
             .join(others, TEAM_SEASON, "left")
             .select("Profile", "Line", F.col("Listed").isNotNull().alias("_in"), F.posexplode(F.array(*map(F.lit, LEVELS))).alias("_level", "_line"))
             .select(inputs(F.col("_level")).alias("features"),
                     (F.col("_in") & ((F.col("_level") == 0) | F.coalesce(F.col("Line") <= F.col("_line"), F.lit(False)))).cast("double").alias("label")))
    if train.isEmpty():
        return own.select("League", "TeamID", F.lit(0.5).alias("Chance"))
    scored = LogisticRegression(regParam=1e-3).fit(train).transform(own.withColumn("features", inputs(F.lit(0))))
    return scored.select("League", "TeamID", vector_to_array("probability")[1].alias("Chance"))


def project_field(features: DataFrame, seeds: DataFrame, season: int) -> DataFrame:
    """``League``, ``TeamID``, ``Rank``, ``InField`` and ``Line`` of each team of ``season``, whose own seeds are not looked at.

    Size and lines of a league's field are those of its latest earlier one, or else of its
    first later one.  Equally likely teams are ranked by id.
    """
    lines = (seed_numbers(seeds).filter(F.col("Season") != season).groupBy(*TEAM_SEASON)
             .agg(F.min("SeedNum").alias("Line"), F.lit(True).alias("Listed")))
    pattern = lines.groupBy("League").agg(F.coalesce(
        F.max(F.when(F.col("Season") < season, F.col("Season"))), F.min("Season")).alias("Season"))
    place = F.row_number().over(Window.partitionBy("League").orderBy(F.col("Line").asc_nulls_last()))
    places = lines.join(pattern, ["League", "Season"]).select("League", place.alias("Rank"), "Line", F.lit(True).alias("_in"))
    rank = F.row_number().over(Window.partitionBy("League").orderBy(F.col("Chance").desc(), "TeamID"))
    return (field_chances(features, lines, season).select("League", "TeamID", rank.alias("Rank")).join(places, ["League", "Rank"], "left")
            .select("League", "TeamID", "Rank", F.coalesce("_in", F.lit(False)).alias("InField"), "Line"))
