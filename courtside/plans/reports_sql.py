"""DuckDB SQL stating what the report jobs return, used to test them."""

from courtside.plans.features_sql import (
    CURRENT_GAMES_CTE, EFFICIENCY_CTE, RANKING_CONSENSUS_CTE, SEED_NUMBERS_CTE,
    TEAM_SEASON_STATS_CTE, elo_cte,
)

TEAM_GAMES_CTE = """
tg AS (
  SELECT League, Season, DayNum, GameID, WTeamID AS TeamID, LTeamID AS OppID, true AS Won,
         WScore AS Score, LScore AS OppScore, WLoc FROM games
  UNION ALL
  SELECT League, Season, DayNum, GameID, LTeamID, WTeamID, false, LScore, WScore, WLoc FROM games)
"""

HEAD_TO_HEAD_RECORDS = f"""
WITH {CURRENT_GAMES_CTE}
SELECT League, least(WTeamID, LTeamID) AS TeamA, greatest(WTeamID, LTeamID) AS TeamB,
       count(*) AS Games, count(*) FILTER (WHERE WTeamID < LTeamID) AS AWins,
       count(*) FILTER (WHERE WTeamID > LTeamID) AS BWins,
       min(Season) AS FirstSeason, max(Season) AS LastSeason,
       avg(CASE WHEN WTeamID < LTeamID THEN WScore - LScore ELSE LScore - WScore END) AS MeanMarginA
FROM games GROUP BY 1, 2, 3
"""

HOME_AWAY_SPLITS = f"""
WITH {CURRENT_GAMES_CTE}, {TEAM_GAMES_CTE},
v AS (SELECT *, CASE WHEN WLoc = 'H' THEN (CASE WHEN Won THEN 'H' ELSE 'A' END)
                     WHEN WLoc = 'A' THEN (CASE WHEN Won THEN 'A' ELSE 'H' END)
                     ELSE 'N' END AS Venue FROM tg)
SELECT League, Season, TeamID,
       count(*) FILTER (WHERE Won AND Venue = 'H') AS HomeWins,
       count(*) FILTER (WHERE NOT Won AND Venue = 'H') AS HomeLosses,
       count(*) FILTER (WHERE Won AND Venue = 'A') AS AwayWins,
       count(*) FILTER (WHERE NOT Won AND Venue = 'A') AS AwayLosses,
       count(*) FILTER (WHERE Won AND Venue = 'N') AS NeutralWins,
       count(*) FILTER (WHERE NOT Won AND Venue = 'N') AS NeutralLosses
FROM v GROUP BY ALL
"""

OVERTIME_SUMMARY = f"""
WITH {CURRENT_GAMES_CTE}
SELECT League, Season, count(*) AS Games, count(*) FILTER (WHERE NumOT > 0) AS OTGames,
       (count(*) FILTER (WHERE NumOT > 0)) / count(*) AS OTShare, max(NumOT) AS MaxOT,
       avg(WScore - LScore) FILTER (WHERE NumOT > 0) AS MeanMarginOT
FROM games GROUP BY ALL
"""

ROLLING_TEAM_FORM = f"""
WITH {CURRENT_GAMES_CTE}, {TEAM_GAMES_CTE}
SELECT League, Season, TeamID, GameID, Won,
       row_number() OVER w AS GameNo,
       avg(Won::INT::DOUBLE) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS Last10WinRate
FROM tg WINDOW w AS (PARTITION BY League, Season, TeamID ORDER BY DayNum, GameID)
"""

WIN_STREAKS = f"""
WITH {CURRENT_GAMES_CTE}, {TEAM_GAMES_CTE},
marks AS (SELECT *, CASE WHEN Won IS DISTINCT FROM lag(Won) OVER w THEN 1 ELSE 0 END AS brk
          FROM tg WINDOW w AS (PARTITION BY League, Season, TeamID ORDER BY DayNum, GameID)),
runs AS (SELECT *, sum(brk) OVER (PARTITION BY League, Season, TeamID ORDER BY DayNum, GameID) AS run
         FROM marks),
lens AS (SELECT League, Season, TeamID, Won, run, count(*) AS len FROM runs GROUP BY ALL)
SELECT League, Season, TeamID,
       coalesce(max(len) FILTER (WHERE Won), 0)::INT AS LongestWinStreak,
       coalesce(max(len) FILTER (WHERE NOT Won), 0)::INT AS LongestLossStreak
FROM lens GROUP BY ALL
"""

TOP_ELO_TEAMS = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()},
ranked AS (SELECT *, (rank() OVER (PARTITION BY League, Season ORDER BY Elo DESC))::INT AS Rank FROM elo)
SELECT * FROM ranked WHERE Rank <= 25
"""

LEAGUE_SEASON_SUMMARY = f"""
WITH {CURRENT_GAMES_CTE},
teams AS (SELECT League, Season, count(DISTINCT t) AS Teams
          FROM (SELECT League, Season, WTeamID AS t FROM games UNION ALL
                SELECT League, Season, LTeamID FROM games) GROUP BY ALL)
SELECT g.League, g.Season, count(*) AS Games, any_value(t.Teams) AS Teams,
       avg(WScore + LScore) AS MeanPoints, avg(WScore - LScore) AS MeanMargin,
       CASE WHEN count(*) FILTER (WHERE WLoc IN ('H', 'A')) > 0
            THEN (count(*) FILTER (WHERE WLoc = 'H')) / (count(*) FILTER (WHERE WLoc IN ('H', 'A'))) END
         AS HomeWinShare,
       min(DayNum) AS FirstDay, max(DayNum) AS LastDay
FROM games g JOIN teams t ON t.League = g.League AND t.Season = g.Season
GROUP BY g.League, g.Season
"""

STRENGTH_OF_SCHEDULE = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {EFFICIENCY_CTE}, {TEAM_SEASON_STATS_CTE}, {elo_cte()}, {TEAM_GAMES_CTE}
SELECT tg.League, tg.Season, tg.TeamID, count(*) AS Games, avg(e.Elo) AS OppMeanElo,
       avg(s.WinRate) AS OppMeanWinRate
FROM tg LEFT JOIN elo e ON e.League = tg.League AND e.Season = tg.Season AND e.TeamID = tg.OppID
LEFT JOIN stats s ON s.League = tg.League AND s.Season = tg.Season AND s.TeamID = tg.OppID
GROUP BY ALL
"""

FINAL_GAMES_CTE = """
finals AS (SELECT League, Season, WTeamID AS Champion, LTeamID AS RunnerUp FROM tourney_results
           QUALIFY row_number() OVER (PARTITION BY League, Season ORDER BY DayNum DESC, GameID DESC) = 1)
"""

TOURNEY_TEAM_RESULTS = f"""
WITH {FINAL_GAMES_CTE},
t AS (SELECT League, Season, WTeamID AS TeamID, 1 AS w, DayNum FROM tourney_results
      UNION ALL SELECT League, Season, LTeamID, 0, DayNum FROM tourney_results)
SELECT t.League, t.Season, t.TeamID, count(*) AS Games, sum(w)::BIGINT AS Wins, max(DayNum) AS LastDay,
       coalesce(bool_or(f.Champion = t.TeamID), false) AS Champion
FROM t LEFT JOIN finals f ON f.League = t.League AND f.Season = t.Season
GROUP BY ALL
"""

CHAMPION_HISTORY = f"""
WITH {CURRENT_GAMES_CTE}, {EFFICIENCY_CTE}, {TEAM_SEASON_STATS_CTE}, {SEED_NUMBERS_CTE}, {FINAL_GAMES_CTE},
one AS (SELECT League, Season, TeamID, CASE WHEN count(*) = 1 THEN any_value(SeedNum) END AS ChampionSeed
        FROM seednums GROUP BY ALL)
SELECT f.League, f.Season, f.Champion, f.RunnerUp, o.ChampionSeed, s.Wins AS ChampionWins,
       s.Losses AS ChampionLosses
FROM finals f
LEFT JOIN one o ON o.League = f.League AND o.Season = f.Season AND o.TeamID = f.Champion
LEFT JOIN stats s ON s.League = f.League AND s.Season = f.Season AND s.TeamID = f.Champion
"""

SEED_LINES_CTE = f"""
{SEED_NUMBERS_CTE},
lines AS (SELECT League, Season, TeamID, any_value(SeedNum)::INT AS Line FROM seednums
          GROUP BY ALL HAVING count(*) = 1 AND any_value(SeedNum) IS NOT NULL),
lg AS (SELECT t.League, t.Season, t.GameID, w.Line AS WLine, l.Line AS LLine FROM tourney_results t
       JOIN lines w ON w.League = t.League AND w.Season = t.Season AND w.TeamID = t.WTeamID
       JOIN lines l ON l.League = t.League AND l.Season = t.Season AND l.TeamID = t.LTeamID)
"""

SEED_PAIRING_HISTORY = f"""
WITH {SEED_LINES_CTE}
SELECT least(WLine, LLine) AS LowLine, greatest(WLine, LLine) AS HighLine, count(*) AS Games,
       count(*) FILTER (WHERE WLine <= LLine) AS LowLineWins
FROM lg GROUP BY 1, 2
"""

SEED_UPSET_RATES = f"""
WITH {SEED_LINES_CTE}
SELECT League, Season, count(*) AS Games, count(*) FILTER (WHERE WLine > LLine) AS Upsets,
       (count(*) FILTER (WHERE WLine > LLine)) / count(*) AS UpsetRate
FROM lg WHERE WLine <> LLine GROUP BY ALL
"""

CONFERENCE_TOURNEY_RECORDS = """
WITH t AS (SELECT League, Season, WTeamID AS TeamID, 1 AS w FROM tourney_results
           UNION ALL SELECT League, Season, LTeamID, 0 FROM tourney_results)
SELECT c.League, c.Season, c.ConfAbbrev, sum(w)::BIGINT AS Wins, (count(*) - sum(w))::BIGINT AS Losses,
       count(DISTINCT t.TeamID) AS Teams
FROM t JOIN team_conferences c ON c.League = t.League AND c.Season = t.Season AND c.TeamID = t.TeamID
GROUP BY ALL
"""

CONFERENCE_STANDINGS = f"""
WITH {CURRENT_GAMES_CTE},
cg AS (SELECT g.League, g.Season, cw.ConfAbbrev, g.WTeamID, g.LTeamID FROM games g
       JOIN team_conferences cw ON cw.League = g.League AND cw.Season = g.Season AND cw.TeamID = g.WTeamID
       JOIN team_conferences cl ON cl.League = g.League AND cl.Season = g.Season AND cl.TeamID = g.LTeamID
       WHERE cw.ConfAbbrev = cl.ConfAbbrev),
cnt AS (SELECT League, Season, ConfAbbrev, TeamID, sum(w)::BIGINT AS ConfWins, sum(1 - w)::BIGINT AS ConfLosses
        FROM (SELECT League, Season, ConfAbbrev, WTeamID AS TeamID, 1 AS w FROM cg
              UNION ALL SELECT League, Season, ConfAbbrev, LTeamID, 0 FROM cg) GROUP BY ALL),
tab AS (SELECT c.League, c.Season, c.ConfAbbrev, c.TeamID, coalesce(n.ConfWins, 0) AS ConfWins,
               coalesce(n.ConfLosses, 0) AS ConfLosses
        FROM team_conferences c LEFT JOIN cnt n ON n.League = c.League AND n.Season = c.Season
             AND n.ConfAbbrev = c.ConfAbbrev AND n.TeamID = c.TeamID)
SELECT *, (rank() OVER (PARTITION BY League, Season, ConfAbbrev ORDER BY ConfWins - ConfLosses DESC))::INT AS Place
FROM tab
"""

BOX_SCORE_ANOMALIES = f"""
WITH {CURRENT_GAMES_CTE},
sides AS (
  SELECT GameID, 'W' AS Side, WScore AS Score, WFGM AS FGM, WFGA AS FGA, WFGM3 AS FGM3, WFGA3 AS FGA3,
         WFTM AS FTM, WFTA AS FTA FROM games
  UNION ALL
  SELECT GameID, 'L', LScore, LFGM, LFGA, LFGM3, LFGA3, LFTM, LFTA FROM games),
checks AS (
  SELECT GameID, Side, 'score' AS Rule, Score <> 2 * FGM + FGM3 + FTM AS broken FROM sides
  UNION ALL SELECT GameID, Side, 'fg', FGM > FGA FROM sides
  UNION ALL SELECT GameID, Side, 'fg3', FGM3 > FGA3 FROM sides
  UNION ALL SELECT GameID, Side, 'ft', FTM > FTA FROM sides
  UNION ALL SELECT GameID, Side, 'three_in_fg', FGM3 > FGM FROM sides
  UNION ALL SELECT GameID, Side, 'fga3_in_fga', FGA3 > FGA FROM sides)
SELECT GameID, Side, Rule FROM checks WHERE broken
"""

GAME_DUPLICATE_AUDIT = """
WITH d AS (SELECT DISTINCT * FROM game_results),
vers AS (SELECT League, Season, GameID, count(*) AS v FROM d GROUP BY ALL),
latest AS (SELECT * FROM game_results
           QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY LoadedAt DESC) = 1),
inv AS (SELECT League, Season, count(*) AS Invalid FROM latest
        WHERE WScore IS NULL OR LScore IS NULL OR WScore <= LScore OR WTeamID = LTeamID GROUP BY ALL),
base AS (SELECT League, Season, count(*) AS Rows, count(DISTINCT GameID) AS Games,
                count(*) FILTER (WHERE WLoc IS NULL) AS NullWLoc FROM game_results GROUP BY ALL),
dist AS (SELECT League, Season, count(*) AS DistinctRows FROM d GROUP BY ALL),
corr AS (SELECT League, Season, count(*) FILTER (WHERE v > 1) AS Corrected FROM vers GROUP BY ALL)
SELECT b.League, b.Season, b.Rows, b.Games, b.Rows - d.DistinctRows AS ExactRepeats, c.Corrected,
       coalesce(i.Invalid, 0) AS Invalid, b.NullWLoc
FROM base b JOIN dist d USING (League, Season) JOIN corr c USING (League, Season)
LEFT JOIN inv i USING (League, Season)
"""

LATE_ARRIVAL_REPORT = """
WITH r AS (
  SELECT g.League, g.Season, g.DayNum, g.LoadedAt,
         (epoch_us(g.LoadedAt) - epoch_us((c.DayZero + (g.DayNum + 1))::TIMESTAMP)) / 3.6e9 AS DelayHours
  FROM game_results g
  LEFT JOIN (SELECT DISTINCT League, Season, DayZero FROM season_calendar) c
    ON c.League = g.League AND c.Season = g.Season),
days AS (SELECT League, Season, DayNum, max(LoadedAt) AS dmax FROM game_results GROUP BY ALL),
prior AS (SELECT League, Season, DayNum,
                 max(dmax) OVER (PARTITION BY League ORDER BY Season, DayNum
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM days)
SELECT r.League, r.Season, count(*) AS Rows, count(*) FILTER (WHERE DelayHours > 48) AS LateRows,
       max(DelayHours) AS MaxDelayHours, count(*) FILTER (WHERE r.LoadedAt < p.prior) AS OutOfOrder
FROM r JOIN prior p USING (League, Season, DayNum)
GROUP BY ALL
"""

RANKING_SYSTEM_COVERAGE = """
SELECT o.League, o.Season, o.SystemName, count(*) AS Rows, count(DISTINCT RankingDayNum) AS Days,
       count(DISTINCT TeamID) AS Teams, min(RankingDayNum) AS FirstDay, max(RankingDayNum) AS LastDay,
       count(*) - any_value(d.n) AS ExactRepeats
FROM rank_ordinals o
JOIN (SELECT League, Season, SystemName, count(*) AS n
      FROM (SELECT DISTINCT * FROM rank_ordinals) GROUP BY ALL) d
  ON d.League = o.League AND d.Season = o.Season AND d.SystemName = o.SystemName
GROUP BY ALL
"""

RANKING_MOVEMENT = """
SELECT League, Season, SystemName, TeamID, min(RankingDayNum) AS FirstDay, max(RankingDayNum) AS LastDay,
       arg_min(OrdinalRank, RankingDayNum) AS FirstRank, arg_max(OrdinalRank, RankingDayNum) AS LastRank,
       arg_min(OrdinalRank, RankingDayNum) - arg_max(OrdinalRank, RankingDayNum) AS Change,
       count(DISTINCT RankingDayNum) AS Rankings
FROM rank_ordinals GROUP BY ALL
"""

RANKING_SYSTEM_TOURNEY_ACCURACY = """
WITH last AS (SELECT League, Season, SystemName, max(RankingDayNum) AS d FROM rank_ordinals GROUP BY ALL),
fin AS (SELECT DISTINCT o.League, o.Season, o.SystemName, o.TeamID, o.OrdinalRank FROM rank_ordinals o
        JOIN last l ON l.League = o.League AND l.Season = o.Season AND l.SystemName = o.SystemName
        WHERE o.RankingDayNum = l.d)
SELECT t.League, t.Season, w.SystemName, count(*) AS Games,
       count(*) FILTER (WHERE w.OrdinalRank < l.OrdinalRank) AS Correct,
       count(*) FILTER (WHERE w.OrdinalRank = l.OrdinalRank) AS Tied,
       (count(*) FILTER (WHERE w.OrdinalRank < l.OrdinalRank)) / count(*) AS Accuracy
FROM tourney_results t
JOIN fin w ON w.League = t.League AND w.Season = t.Season AND w.TeamID = t.WTeamID
JOIN fin l ON l.League = t.League AND l.Season = t.Season AND l.SystemName = w.SystemName
          AND l.TeamID = t.LTeamID
GROUP BY ALL
"""

ELO_TOURNEY_FORECAST = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()}
SELECT t.GameID, t.League, t.Season, t.WTeamID, t.LTeamID, w.Elo AS EloW, l.Elo AS EloL,
       1 / (1 + pow(10, (l.Elo - w.Elo) / 400)) AS ProbW
FROM tourney_results t
LEFT JOIN elo w ON w.League = t.League AND w.Season = t.Season AND w.TeamID = t.WTeamID
LEFT JOIN elo l ON l.League = t.League AND l.Season = t.Season AND l.TeamID = t.LTeamID
"""

RANKING_ELO_AGREEMENT = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()}, {RANKING_CONSENSUS_CTE},
both_ AS (SELECT c.League, c.Season, c.TeamID, c.OrdinalRank_mean, e.Elo FROM consensus c
          JOIN elo e ON e.League = c.League AND e.Season = c.Season AND e.TeamID = c.TeamID),
ranked AS (SELECT *, avg(p1) OVER (PARTITION BY League, Season, OrdinalRank_mean) AS r1,
                  avg(p2) OVER (PARTITION BY League, Season, Elo) AS r2
           FROM (SELECT *, row_number() OVER (PARTITION BY League, Season ORDER BY OrdinalRank_mean) AS p1,
                        row_number() OVER (PARTITION BY League, Season ORDER BY Elo DESC) AS p2 FROM both_))
SELECT League, Season, count(*) AS Teams,
       CASE WHEN stddev_pop(r1) > 0 AND stddev_pop(r2) > 0 THEN corr(r1, r2) END AS Spearman
FROM ranked GROUP BY ALL HAVING count(*) >= 3
"""

CONFERENCE_NONCONFERENCE_SPLIT = f"""
WITH {CURRENT_GAMES_CTE}, {TEAM_GAMES_CTE},
r AS (SELECT tg.League, tg.Season, tg.TeamID, c.ConfAbbrev, tg.Won,
             EXISTS (SELECT 1 FROM team_conferences o WHERE o.League = tg.League AND o.Season = tg.Season
                     AND o.TeamID = tg.OppID AND o.ConfAbbrev = c.ConfAbbrev) AS InConf
      FROM tg JOIN team_conferences c ON c.League = tg.League AND c.Season = tg.Season AND c.TeamID = tg.TeamID)
SELECT League, Season, TeamID, ConfAbbrev,
       count(*) FILTER (WHERE Won AND InConf) AS ConfWins, count(*) FILTER (WHERE NOT Won AND InConf) AS ConfLosses,
       count(*) FILTER (WHERE Won AND NOT InConf) AS OtherWins,
       count(*) FILTER (WHERE NOT Won AND NOT InConf) AS OtherLosses
FROM r GROUP BY ALL
"""

ELO_RATING_VOLATILITY = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()},
lg AS (SELECT g.League, g.Season, g.DayNum, g.GameID, g.WTeamID, g.LTeamID, x.EloW_before, x.EloL_before
       FROM games g JOIN elo_log x USING (GameID)),
s AS (SELECT League, Season, DayNum, GameID, WTeamID AS TeamID, EloW_before AS b FROM lg
      UNION ALL SELECT League, Season, DayNum, GameID, LTeamID, EloL_before FROM lg)
SELECT League, Season, TeamID, count(*) AS Games, arg_min(b, (DayNum, GameID)) AS FirstElo,
       arg_max(b, (DayNum, GameID)) AS LastElo, coalesce(stddev_samp(b), 0) AS EloStd
FROM s GROUP BY ALL
"""
