"""DuckDB SQL stating what the forecast jobs return, used to test them."""

from courtside.plans.features_sql import CURRENT_GAMES_CTE, EFFICIENCY_CTE, TEAM_SEASON_STATS_CTE, elo_cte
from courtside.plans.matchups_sql import PARSED_CTE

_SIDES = """
sides AS (SELECT GameID, League, Season, DayNum, WTeamID AS t, LTeamID AS o, true AS won, WScore - LScore AS margin,
                 CASE WLoc WHEN 'H' THEN 1 WHEN 'A' THEN -1 ELSE 0 END AS venue FROM games
          UNION ALL
          SELECT GameID, League, Season, DayNum, LTeamID, WTeamID, false, LScore - WScore,
                 CASE WLoc WHEN 'H' THEN -1 WHEN 'A' THEN 1 ELSE 0 END FROM games)
"""

# Every value looks back from the game itself: earlier games by a join, each system's
# latest earlier ranking by an as-of join.
PREGAME_FEATURES = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {elo_cte()}, {_SIDES},
record AS (SELECT s.GameID, s.t, count(e.GameID) AS n, avg(CASE WHEN e.won THEN 1e0 ELSE 0e0 END) AS rate, avg(e.margin) AS margin
           FROM sides s LEFT JOIN sides e ON e.League = s.League AND e.Season = s.Season AND e.t = s.t AND e.DayNum < s.DayNum
           GROUP BY ALL),
rated AS (SELECT GameID, WTeamID AS t, EloW_before AS elo FROM games JOIN elo_log USING (GameID)
          UNION ALL SELECT GameID, LTeamID, EloL_before FROM games JOIN elo_log USING (GameID)),
day_elo AS (SELECT League, Season, DayNum, t, arg_min(elo, GameID) AS elo FROM sides JOIN rated USING (GameID, t) GROUP BY ALL),
systems AS (SELECT DISTINCT League, Season, TeamID AS t, SystemName FROM rank_ordinals),
asked AS (SELECT s.GameID, s.League, s.Season, s.DayNum - 1 AS d, s.t, y.SystemName FROM sides s JOIN systems y USING (League, Season, t)),
last_rank AS (SELECT a.GameID, a.t, r.OrdinalRank FROM asked a ASOF JOIN rank_ordinals r
           ON a.League = r.League AND a.Season = r.Season AND a.t = r.TeamID AND a.SystemName = r.SystemName AND a.d >= r.RankingDayNum),
ranked AS (SELECT GameID, t, avg(OrdinalRank) AS rank FROM last_rank GROUP BY ALL),
state AS (SELECT s.*, n, CASE WHEN n > 0 THEN rate ELSE 0 END AS rate, coalesce(record.margin, 0) AS avg_margin, elo, coalesce(rank, 175) AS rank
          FROM sides s JOIN record USING (GameID, t) JOIN day_elo USING (League, Season, DayNum, t) LEFT JOIN ranked USING (GameID, t))
SELECT a.GameID, a.League, a.Season, a.DayNum, a.t AS Team1, b.t AS Team2, a.won AS Team1Won, a.venue AS Venue1,
       a.n AS Games_1, a.rate AS WinRate_1, a.avg_margin AS AvgMargin_1, a.elo AS Elo_1, a.rank AS Rank_1,
       b.n AS Games_2, b.rate AS WinRate_2, b.avg_margin AS AvgMargin_2, b.elo AS Elo_2, b.rank AS Rank_2
FROM state a JOIN state b ON a.GameID = b.GameID AND a.t < b.t
"""

COMMON_OPPONENT_REPORT = f"""
WITH {CURRENT_GAMES_CTE}, {_SIDES}, {PARSED_CTE},
shared AS (SELECT p.RowSeq, a.o FROM parsed p JOIN sides a ON a.Season = p.Season AND a.t = p.Team1
           INTERSECT SELECT p.RowSeq, b.o FROM parsed p JOIN sides b ON b.Season = p.Season AND b.t = p.Team2),
played AS (SELECT p.RowSeq, s.t = p.Team1 AS one, s.won, s.margin
           FROM parsed p JOIN shared USING (RowSeq) JOIN sides s ON s.Season = p.Season AND s.o = shared.o AND s.t IN (p.Team1, p.Team2)),
results AS (SELECT RowSeq, count(*) FILTER (one) AS n1, count(*) FILTER (NOT one) AS n2,
                   avg(CASE WHEN won THEN 1e0 ELSE 0e0 END) FILTER (one) AS w1, avg(CASE WHEN won THEN 1e0 ELSE 0e0 END) FILTER (NOT one) AS w2,
                   avg(margin) FILTER (one) AS m1, avg(margin) FILTER (NOT one) AS m2 FROM played GROUP BY ALL),
met AS (SELECT p.RowSeq, count(*) AS n, count(*) FILTER (won) AS won
        FROM parsed p JOIN sides s ON s.Season = p.Season AND s.t = p.Team1 AND s.o = p.Team2 GROUP BY ALL)
SELECT ID, (SELECT count(*) FROM shared WHERE shared.RowSeq = p.RowSeq) AS CommonOpponents,
       coalesce(n1, 0) AS Games_1, w1 AS WinRate_1, m1 AS AvgMargin_1, coalesce(n2, 0) AS Games_2, w2 AS WinRate_2, m2 AS AvgMargin_2,
       coalesce(met.n, 0) AS Meetings, coalesce(met.won, 0) AS MeetingsWon_1
FROM parsed p LEFT JOIN results USING (RowSeq) LEFT JOIN met USING (RowSeq)
"""

_PROFILE = ["AvgScore", "AvgDiff", "FGM", "FGM3", "FTA", '"TO"', "AvgScoreAllowed", "WinRate", "AvgOE", "AvgDE", "NetRating",
            "AvgTS_combined", "AvgRebRate_combined", "Elo"]
_SCALED = ", ".join(f"CASE WHEN stddev_pop({c}) OVER s < 1e-9 THEN 0 ELSE ({c} - avg({c}) OVER s) / stddev_pop({c}) OVER s END" for c in _PROFILE)

# Every team is compared with every candidate.
COMPARABLE_TEAM_SEASONS = f"""
WITH RECURSIVE {CURRENT_GAMES_CTE}, {EFFICIENCY_CTE}, {TEAM_SEASON_STATS_CTE}, {elo_cte()},
profiles AS (SELECT League, Season, TeamID, [{_SCALED}] AS p FROM stats JOIN elo USING (League, Season, TeamID)
             WINDOW s AS (PARTITION BY League, Season)),
past AS (SELECT League, Season, TeamID, sum(won)::BIGINT AS wins
         FROM (SELECT League, Season, WTeamID AS TeamID, 1 AS won FROM tourney_results
               UNION ALL SELECT League, Season, LTeamID, 0 FROM tourney_results) GROUP BY ALL),
near AS (SELECT a.League, a.TeamID, b.Season AS LikeSeason, b.TeamID AS LikeTeamID, list_distance(a.p, b.p) AS Distance, wins AS TourneyWins
         FROM profiles a JOIN profiles b ON a.League = b.League AND a.Season = 2026 AND b.Season < 2026
         JOIN past ON past.League = b.League AND past.Season = b.Season AND past.TeamID = b.TeamID)
SELECT League, TeamID, row_number() OVER (PARTITION BY League, TeamID ORDER BY Distance, LikeSeason DESC, LikeTeamID)::INT AS Rank,
       LikeSeason, LikeTeamID, Distance, TourneyWins
FROM near QUALIFY Rank <= 10
"""
