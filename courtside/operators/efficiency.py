"""Per-game efficiency: possessions, offensive efficiency, true shooting, rebounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import clip_lower


def efficiency_columns() -> dict:
    """Column expressions for both sides of a game row (W = winner, L = loser).

    A null count makes every value that uses it null.  Offensive efficiency
    and true shooting guard their denominators with a lower bound of 1; with
    no rebounds recorded the winner's share is 0 and the loser's is 1.
    """
    cols = {"PointDiff": F.col("WScore") - F.col("LScore")}
    for s in ("W", "L"):
        cols[f"{s}_Poss"] = (F.col(f"{s}FGA") - F.col(f"{s}OR") + F.col(f"{s}TO")
                             + 0.44 * F.col(f"{s}FTA"))
    for s in ("W", "L"):
        cols[f"{s}_OE"] = 100.0 * F.col(f"{s}Score") / clip_lower(cols[f"{s}_Poss"], 1.0)
    for s in ("W", "L"):
        cols[f"{s}_TS"] = F.col(f"{s}Score") / clip_lower(
            2.0 * (F.col(f"{s}FGA") + 0.44 * F.col(f"{s}FTA")), 1.0)
    rebounds = F.col("WDR") + F.col("WOR")
    total = rebounds + F.col("LDR") + F.col("LOR")
    cols["W_RebRate"] = rebounds / clip_lower(total, 1)
    cols["L_RebRate"] = 1.0 - cols["W_RebRate"]
    return cols


def with_efficiency(games: DataFrame) -> DataFrame:
    return games.withColumns(efficiency_columns())


def game_efficiency(games: DataFrame) -> DataFrame:
    """One row per game with both sides' efficiency figures."""
    return with_efficiency(games).select(
        "GameID", "League", "Season", "PointDiff", "W_Poss", "L_Poss", "W_OE", "L_OE",
        "W_TS", "L_TS", "W_RebRate", "L_RebRate")
