"""DuckDB SQL stating what the feature jobs return, used to test them.

Each constant is a complete query over the input tables registered as views
under their own names.  The SQL deliberately uses the plain join-and-
aggregate forms, so it checks the fused Spark plans independently.
"""

import re

# Current valid games: latest LoadedAt row per GameID with usable scores and teams.
CURRENT_GAMES_CTE = """
latest AS (SELECT * FROM game_results
           QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY LoadedAt DESC) = 1),
games AS (SELECT * FROM latest
          WHERE WScore IS NOT NULL AND LScore IS NOT NULL AND WScore > LScore
            AND WTeamID <> LTeamID)
"""

EFFICIENCY_CTE = """
eff AS (
  SELECT *, WScore - LScore AS PointDiff,
         WFGA - "WOR" + WTO + 0.44e0 * WFTA AS W_Poss,
         LFGA - "LOR" + LTO + 0.44e0 * LFTA AS L_Poss,
         100e0 * WScore / CASE WHEN WFGA - "WOR" + WTO + 0.44e0 * WFTA < 1 THEN 1e0
                               ELSE WFGA - "WOR" + WTO + 0.44e0 * WFTA END AS W_OE,
         100e0 * LScore / CASE WHEN LFGA - "LOR" + LTO + 0.44e0 * LFTA < 1 THEN 1e0
                               ELSE LFGA - "LOR" + LTO + 0.44e0 * LFTA END AS L_OE,
         WScore / CASE WHEN 2 * (WFGA + 0.44e0 * WFTA) < 1 THEN 1e0
                       ELSE 2 * (WFGA + 0.44e0 * WFTA) END AS W_TS,
         LScore / CASE WHEN 2 * (LFGA + 0.44e0 * LFTA) < 1 THEN 1e0
                       ELSE 2 * (LFGA + 0.44e0 * LFTA) END AS L_TS,
         (WDR + "WOR") / CASE WHEN WDR + "WOR" + LDR + "LOR" < 1 THEN 1e0
                              ELSE (WDR + "WOR" + LDR + "LOR")::DOUBLE END AS W_RebRate,
         1 - (WDR + "WOR") / CASE WHEN WDR + "WOR" + LDR + "LOR" < 1 THEN 1e0
                                  ELSE (WDR + "WOR" + LDR + "LOR")::DOUBLE END AS L_RebRate
  FROM games)
"""

GAME_EFFICIENCY = f"""
WITH {CURRENT_GAMES_CTE}, {EFFICIENCY_CTE}
SELECT GameID, League, Season, PointDiff, W_Poss, L_Poss, W_OE, L_OE, W_TS, L_TS,
       W_RebRate, L_RebRate
FROM eff
"""

# Wins and losses aggregated separately and joined, as the profile is defined.
TEAM_SEASON_STATS_CTE = """
wins AS (
  SELECT League, Season, WTeamID AS TeamID, count(*) AS Wins,
         avg(WScore) AS AvgScore, avg(PointDiff) AS AvgDiff, avg(WFGM) AS FGM, avg(WFGM3) AS FGM3,
         avg(WFTA) AS FTA, avg(WTO) AS "TO", avg(W_OE) AS AvgOE, avg(W_TS) AS AvgTS,
         avg(W_RebRate) AS AvgRebRate, avg(L_OE) AS AvgDE
  FROM eff GROUP BY ALL),
losses AS (
  SELECT League, Season, LTeamID AS TeamID, count(*) AS Losses,
         avg(LScore) AS AvgScoreAllowed, avg(LFGM) AS FGM_allowed, avg(LFGM3) AS FGM3_allowed,
         avg(LFTA) AS FTA_allowed, avg(LTO) AS TO_forced, avg(L_TS) AS AvgTS_loss,
         avg(L_RebRate) AS AvgRebRate_loss
  FROM eff GROUP BY ALL),
stats0 AS (
  SELECT coalesce(w.League, l.League) AS League, coalesce(w.Season, l.Season) AS Season,
         coalesce(w.TeamID, l.TeamID) AS TeamID,
         coalesce(Wins, 0)::BIGINT AS Wins, coalesce(Losses, 0)::BIGINT AS Losses,
         coalesce(AvgScore, 0) AS AvgScore, coalesce(AvgDiff, 0) AS AvgDiff,
         coalesce(FGM, 0) AS FGM, coalesce(FGM3, 0) AS FGM3, coalesce(FTA, 0) AS FTA,
         coalesce("TO", 0) AS "TO", coalesce(AvgOE, 0) AS AvgOE, coalesce(AvgTS, 0) AS AvgTS,
         coalesce(AvgRebRate, 0) AS AvgRebRate, coalesce(AvgDE, 0) AS AvgDE,
         coalesce(AvgScoreAllowed, 0) AS AvgScoreAllowed, coalesce(FGM_allowed, 0) AS FGM_allowed,
         coalesce(FGM3_allowed, 0) AS FGM3_allowed, coalesce(FTA_allowed, 0) AS FTA_allowed,
         coalesce(TO_forced, 0) AS TO_forced, coalesce(AvgTS_loss, 0) AS AvgTS_loss,
         coalesce(AvgRebRate_loss, 0) AS AvgRebRate_loss
  FROM wins w FULL OUTER JOIN losses l
    ON w.League = l.League AND w.Season = l.Season AND w.TeamID = l.TeamID),
stats AS (
  SELECT League, Season, TeamID, Wins, Losses, Wins + Losses AS Games, AvgScore, AvgDiff, FGM,
         FGM3, FTA, "TO", AvgOE, AvgTS, AvgRebRate, AvgDE, AvgScoreAllowed, FGM_allowed,
         FGM3_allowed, FTA_allowed, TO_forced, AvgTS_loss, AvgRebRate_loss,
         Wins / (Wins + Losses) AS WinRate, AvgOE - AvgDE AS NetRating,
         (AvgTS * Wins + AvgTS_loss * Losses) / (Wins + Losses) AS AvgTS_combined,
         (AvgRebRate * Wins + AvgRebRate_loss * Losses) / (Wins + Losses) AS AvgRebRate_combined
  FROM stats0)
"""

TEAM_SEASON_STATS = f"WITH {CURRENT_GAMES_CTE}, {EFFICIENCY_CTE}, {TEAM_SEASON_STATS_CTE} SELECT * FROM stats"

SEED_NUMBERS_CTE = """
seednums AS (
  SELECT League, Season, TeamID, Seed,
         CASE WHEN regexp_extract(Seed, '[0-9]+') <> '' THEN regexp_extract(Seed, '[0-9]+')::DOUBLE END
           AS SeedNum
  FROM tourney_seeds)
"""

SEED_NUMBERS = f"WITH {SEED_NUMBERS_CTE} SELECT * FROM seednums"

LATE_FORM_CTE = """
late_rows AS (
  SELECT League, Season, WTeamID AS TeamID, 1 AS w FROM games WHERE DayNum > 100
  UNION ALL
  SELECT League, Season, LTeamID, 0 FROM games WHERE DayNum > 100),
late AS (
  SELECT League, Season, TeamID, sum(w)::BIGINT AS LateWins, (count(*) - sum(w))::BIGINT AS LateLosses,
         sum(w) / greatest(count(*), 1) AS LateWinRate
  FROM late_rows GROUP BY ALL)
"""

LATE_FORM = f"WITH {CURRENT_GAMES_CTE}, {LATE_FORM_CTE} SELECT * FROM late"

RANKING_CONSENSUS_CTE = """
maxday AS (SELECT League, Season, max(RankingDayNum) AS MaxDay FROM rank_ordinals GROUP BY ALL),
consensus AS (
  SELECT o.League, o.Season, o.TeamID, avg(OrdinalRank) AS OrdinalRank_mean,
         min(OrdinalRank)::DOUBLE AS OrdinalRank_min,
         coalesce(stddev_samp(OrdinalRank), 0) AS OrdinalRank_std
  FROM rank_ordinals o JOIN maxday m ON o.League = m.League AND o.Season = m.Season
  WHERE o.RankingDayNum >= m.MaxDay - 30
  GROUP BY ALL)
"""

RANKING_CONSENSUS = f"WITH {RANKING_CONSENSUS_CTE} SELECT * FROM consensus"


def elo_cte(k: float = 20.0, home_adv: float = 100.0, init: float = 1500.0, name: str = "elo") -> str:
    """Carried Elo as a recursive CTE (needs ``WITH RECURSIVE`` and the ``games`` CTE).

    Each league's ratings are a list with one slot per team of the league;
    the recursion applies one game per step to every league at once.
    """
    return f"""
{name}_teams AS (SELECT League, TeamID, row_number() OVER (PARTITION BY League ORDER BY TeamID) AS slot
          FROM (SELECT League, WTeamID AS TeamID FROM games UNION SELECT League, LTeamID FROM games)),
{name}_g AS MATERIALIZED (
  SELECT gm.League, gm.Season, gm.GameID, tw.slot AS w, tl.slot AS l,
         CASE gm.WLoc WHEN 'H' THEN {home_adv}e0 WHEN 'A' THEN -{home_adv}e0 ELSE 0e0 END AS h,
         {k}e0 * ln(1 + (gm.WScore - gm.LScore)) / 2 AS kk,
         row_number() OVER s AS n,
         gm.Season <> coalesce(lag(gm.Season) OVER s, gm.Season) AS opens,
         gm.Season <> coalesce(lead(gm.Season) OVER s, -1) AS closes
  FROM games gm JOIN {name}_teams tw ON tw.League = gm.League AND tw.TeamID = gm.WTeamID
       JOIN {name}_teams tl ON tl.League = gm.League AND tl.TeamID = gm.LTeamID
  WINDOW s AS (PARTITION BY gm.League ORDER BY gm.Season, gm.DayNum, gm.GameID)),
{name}_st(League, n, r0, r, rw, rl, e, d) AS (
  SELECT League, 0::BIGINT, NULL::DOUBLE[], list_transform(range(count(*)), lambda i: NULL::DOUBLE),
         NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
  FROM {name}_teams GROUP BY League
  UNION ALL
  SELECT League, n, r0,
         list_transform(r0, lambda x, i: CASE WHEN i = w THEN rw + d WHEN i = l THEN rl - d ELSE x END),
         rw, rl, e, d
  FROM (SELECT *, kk * (1 - e) AS d
        FROM (SELECT *, 1 / (1 + pow(10, (rl - (rw + h)) / 400)) AS e
              FROM (SELECT *, coalesce(r0[w], {init}e0) AS rw, coalesce(r0[l], {init}e0) AS rl
                    FROM (SELECT g.*, CASE WHEN opens
                                   THEN list_transform(st.r, lambda x: {init}e0 + 0.75e0 * (x - {init}e0))
                                   ELSE st.r END AS r0
                          FROM {name}_st st JOIN {name}_g g ON g.League = st.League AND g.n = st.n + 1))))
),
{name} AS (
  SELECT st.League, g.Season, t.TeamID, st.r[t.slot] AS Elo
  FROM {name}_st st JOIN {name}_g g ON g.League = st.League AND g.n = st.n
       JOIN {name}_teams t ON t.League = st.League
  WHERE g.closes AND st.r[t.slot] IS NOT NULL),
{name}_log AS (
  SELECT g.GameID, st.rw AS EloW_before, st.rl AS EloL_before, st.e AS Expected, st.d AS Moved
  FROM {name}_st st JOIN {name}_g g ON g.League = st.League AND g.n = st.n)
"""


ELO_RATINGS = f"WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()} SELECT * FROM elo"

ELO_RATINGS_CUSTOM = (f"WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte(32.0, 64.0, 1000.0)} "
                      "SELECT * FROM elo")

ELO_GAME_LOG = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()}
SELECT g.GameID, g.League, g.Season, g.DayNum, g.WTeamID, g.LTeamID,
       x.EloW_before, x.EloL_before, x.Expected, x.Moved
FROM games g JOIN elo_log x USING (GameID)
"""

CONFERENCE_STRENGTH_CTE = """
strength AS (
  SELECT e.League, e.Season, c.ConfAbbrev, count(*) AS Teams, avg(e.Elo) AS Conf_Avg_Elo
  FROM elo e JOIN team_conferences c
    ON e.League = c.League AND e.Season = c.Season AND e.TeamID = c.TeamID
  GROUP BY ALL)
"""

CONFERENCE_STRENGTH = (f"WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()}, {CONFERENCE_STRENGTH_CTE} "
                       "SELECT * FROM strength")

CONTEXT_FEATURES_CTE = """
context AS (
  SELECT c.League, c.Season, c.TeamID, c.ConfAbbrev, coalesce(s.Conf_Avg_Elo, 0) AS Conf_Avg_Elo,
         coalesce(l.LateWinRate, 0) AS LateWinRate
  FROM team_conferences c
  LEFT JOIN strength s ON s.League = c.League AND s.Season = c.Season AND s.ConfAbbrev = c.ConfAbbrev
  LEFT JOIN late l ON l.League = c.League AND l.Season = c.Season AND l.TeamID = c.TeamID)
"""

CONTEXT_FEATURES = (f"WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()}, {CONFERENCE_STRENGTH_CTE}, "
                    f"{LATE_FORM_CTE}, {CONTEXT_FEATURES_CTE} SELECT * FROM context")

MEMBERSHIP_KEY_CHECK = """
SELECT 'tourney_seeds' AS SourceTable, League, Season, TeamID, count(*) AS Rows,
       count(DISTINCT Seed) + max(CASE WHEN Seed IS NULL THEN 1 ELSE 0 END) AS "Distinct"
FROM tourney_seeds GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'team_conferences', League, Season, TeamID, count(*),
       count(DISTINCT ConfAbbrev) + max(CASE WHEN ConfAbbrev IS NULL THEN 1 ELSE 0 END)
FROM team_conferences GROUP BY ALL HAVING count(*) > 1
"""

TEAM_FEATURES_CTE = """
features AS (
  SELECT s.*, coalesce(n.SeedNum, 20) AS Seed, coalesce(e.Elo, 1400) AS Elo,
         coalesce(x.Conf_Avg_Elo, 0) AS Conf_Avg_Elo, coalesce(x.LateWinRate, 0) AS LateWinRate,
         coalesce(r.OrdinalRank_mean, 175) AS OrdinalRank_mean,
         coalesce(r.OrdinalRank_min, 175) AS OrdinalRank_min,
         coalesce(r.OrdinalRank_std, 0) AS OrdinalRank_std
  FROM stats s
  LEFT JOIN seednums n ON n.League = s.League AND n.Season = s.Season AND n.TeamID = s.TeamID
  LEFT JOIN elo e ON e.League = s.League AND e.Season = s.Season AND e.TeamID = s.TeamID
  LEFT JOIN context x ON x.League = s.League AND x.Season = s.Season AND x.TeamID = s.TeamID
  LEFT JOIN consensus r ON r.League = s.League AND r.Season = s.Season AND r.TeamID = s.TeamID)
"""

ALL_FEATURE_CTES = (f"{CURRENT_GAMES_CTE}, {EFFICIENCY_CTE}, {TEAM_SEASON_STATS_CTE}, {SEED_NUMBERS_CTE}, "
                    f"{elo_cte()}, {CONFERENCE_STRENGTH_CTE}, {LATE_FORM_CTE}, {CONTEXT_FEATURES_CTE}, "
                    f"{RANKING_CONSENSUS_CTE}, {TEAM_FEATURES_CTE}")

TEAM_FEATURE_BUILD = f"WITH RECURSIVE {ALL_FEATURE_CTES} SELECT * FROM features"

# Every deadline becomes a league of its own, with all tables as seen from there.
POINT_IN_TIME_FEATURES = """
WITH RECURSIVE views AS (
  SELECT League, Season, League || '@' || Season AS view, min(DayZero) + 134 AS deadline FROM season_calendar GROUP BY ALL),
seen_game_results AS (
  SELECT g.* REPLACE (v.view AS League, GameID * 10000 + v.Season AS GameID)
  FROM game_results g JOIN views v ON v.League = g.League AND g.LoadedAt < v.deadline::TIMESTAMP),
seen_tourney_seeds AS (SELECT t.* REPLACE (v.view AS League) FROM tourney_seeds t JOIN views v USING (League, Season)),
seen_team_conferences AS (SELECT t.* REPLACE (v.view AS League) FROM team_conferences t JOIN views v USING (League, Season)),
seen_rank_ordinals AS (SELECT t.* REPLACE (v.view AS League) FROM rank_ordinals t JOIN views v USING (League, Season)),
""" + re.sub("game_results|tourney_seeds|team_conferences|rank_ordinals", r"seen_\g<0>", ALL_FEATURE_CTES) + """
SELECT f.* REPLACE (v.League AS League) FROM features f JOIN views v ON v.view = f.League AND v.Season = f.Season
"""
