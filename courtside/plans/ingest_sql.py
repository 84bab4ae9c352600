"""DuckDB SQL stating what the feed jobs return, used to test them."""

from courtside.plans.features_sql import ALL_FEATURE_CTES

# The clean games table: latest LoadedAt row per GameID that is a valid regular-season game.
GAME_RESULTS_INGEST = """
WITH latest AS (SELECT * FROM game_results
                QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY LoadedAt DESC) = 1)
SELECT * FROM latest WHERE WScore IS NOT NULL AND LScore IS NOT NULL AND WScore > LScore
  AND WTeamID <> LTeamID AND DayNum BETWEEN 0 AND 132
"""

# Merging the later rows into the earlier table must give the same clean table.
GAME_RESULTS_UPSERT = GAME_RESULTS_INGEST

# The refreshed feature table equals a full build over all rows.
FEATURE_TABLE_INCREMENTAL_REFRESH = (
    "WITH RECURSIVE " + ALL_FEATURE_CTES
    + " SELECT League, Season, TeamID, Wins, Losses, WinRate, NetRating, Seed, Elo, Conf_Avg_Elo,"
    " LateWinRate, OrdinalRank_mean FROM features")
