"""DuckDB SQL stating what the matchup jobs return, used to test them."""

from courtside.operators.pairs import DIFF_FEATURES
from courtside.plans.features_sql import ALL_FEATURE_CTES, CURRENT_GAMES_CTE



def _vector_select(first: str, second: str) -> str:
    known = "f1.TeamID IS NOT NULL AND f2.TeamID IS NOT NULL"
    diffs = ", ".join(f'CASE WHEN {known} THEN f1."{c}" - f2."{c}" ELSE 0e0 END AS "d_{c}"'
                      for c in DIFF_FEATURES)
    return (f"{diffs}, CASE WHEN {known} THEN f1.Elo / CASE WHEN f2.Elo < 1 THEN 1e0 ELSE f2.Elo END "
            f"ELSE 0e0 END AS elo_ratio, CASE WHEN {known} THEN f1.Seed * f2.Seed ELSE 0e0 END AS seed_product")


TRAINING_PAIRS_CTE = f"""
tp AS (SELECT t.GameID, t.Season, t.WTeamID, t.LTeamID, {_vector_select('WTeamID', 'LTeamID')}, 1e0 AS label
       FROM tourney_results t
       LEFT JOIN features f1 ON f1.Season = t.Season AND f1.TeamID = t.WTeamID
       LEFT JOIN features f2 ON f2.Season = t.Season AND f2.TeamID = t.LTeamID)
"""

TRAINING_PAIRS = f"WITH RECURSIVE {ALL_FEATURE_CTES}, {TRAINING_PAIRS_CTE} SELECT * FROM tp"

_NEG = ", ".join(f'0e0 - "d_{c}"' for c in DIFF_FEATURES)
_POS = ", ".join(f'"d_{c}"' for c in DIFF_FEATURES)

MIRRORED_TRAINING_SET = f"""
WITH RECURSIVE {ALL_FEATURE_CTES}, {TRAINING_PAIRS_CTE}
SELECT GameID, false AS Mirrored, {_POS}, elo_ratio, seed_product, 1e0 AS label FROM tp
UNION ALL
SELECT GameID, true, {_NEG}, 1 / CASE WHEN elo_ratio < 0.01 THEN 0.01e0 ELSE elo_ratio END,
       seed_product, 0e0 FROM tp
"""

PARSED_CTE = """
parsed AS (SELECT row_number() OVER () AS RowSeq, ID, split_part(ID, '_', 1)::INT AS Season,
                  split_part(ID, '_', 2)::BIGINT AS Team1, split_part(ID, '_', 3)::BIGINT AS Team2
           FROM matchup_requests)
"""

MATCHUP_ID_PARSE = f"WITH {PARSED_CTE} SELECT * FROM parsed"

MATCHUP_FEATURES = f"""
WITH RECURSIVE {ALL_FEATURE_CTES}, {PARSED_CTE}
SELECT p.ID, {_vector_select('Team1', 'Team2')}
FROM parsed p
LEFT JOIN features f1 ON f1.Season = p.Season AND f1.TeamID = p.Team1
LEFT JOIN features f2 ON f2.Season = p.Season AND f2.TeamID = p.Team2
"""

MATCHUP_GRID_BUILD = f"""
WITH {CURRENT_GAMES_CTE},
act AS (SELECT DISTINCT League, t FROM (SELECT League, WTeamID AS t FROM games WHERE Season = 2026
                                        UNION ALL SELECT League, LTeamID FROM games WHERE Season = 2026))
SELECT a.League, '2026_' || a.t || '_' || b.t AS ID, 0.5e0 AS Pred
FROM act a JOIN act b ON a.League = b.League AND a.t < b.t
"""
