"""Tournament seeds: numeric seed lines and seed-line history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import seed_line


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """Every seed row with its numeric line ``SeedNum`` (null when unparsable)."""
    return seeds.select("League", "Season", "TeamID", "Seed", seed_line("Seed").alias("SeedNum"))


def unique_seed_lines(seeds: DataFrame) -> DataFrame:
    """(League, Season, TeamID, Line) for teams with exactly one seed row and a parsable line."""
    return (seed_numbers(seeds).groupBy("League", "Season", "TeamID")
            .agg(F.count(F.lit(1)).alias("_rows"), F.first("SeedNum", ignorenulls=True).alias("_num"))
            .filter((F.col("_rows") == 1) & F.col("_num").isNotNull())
            .select("League", "Season", "TeamID", F.col("_num").cast("int").alias("Line")))


def _games_with_lines(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    lines = unique_seed_lines(seeds)
    w = lines.select("League", "Season", F.col("TeamID").alias("WTeamID"), F.col("Line").alias("WLine"))
    l_ = lines.select("League", "Season", F.col("TeamID").alias("LTeamID"), F.col("Line").alias("LLine"))
    return (tourney.select("League", "Season", "GameID", "WTeamID", "LTeamID")
            .join(w, ["League", "Season", "WTeamID"]).join(l_, ["League", "Season", "LTeamID"]))


def seed_pairing_history(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    """Tournament results per pair of seed lines (LowLine <= HighLine)."""
    g = _games_with_lines(tourney, seeds)
    low = F.least("WLine", "LLine")
    return (g.groupBy(low.alias("LowLine"), F.greatest("WLine", "LLine").alias("HighLine"))
            .agg(F.count(F.lit(1)).alias("Games"),
                 F.count_if(F.col("WLine") == low).alias("LowLineWins")))


def seed_upset_rates(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    """Share of games between different seed lines won by the larger line number."""
    g = _games_with_lines(tourney, seeds).filter(F.col("WLine") != F.col("LLine"))
    return (g.groupBy("League", "Season")
            .agg(F.count(F.lit(1)).alias("Games"),
                 F.count_if(F.col("WLine") > F.col("LLine")).alias("Upsets"))
            .withColumn("UpsetRate", F.col("Upsets") / F.col("Games")))
