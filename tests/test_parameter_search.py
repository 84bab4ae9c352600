"""Rating grid search against a brute-force rating loop in plain Python."""

import math

import pytest

from courtside.plans import reports
from oracle import duck

GAMES = """
WITH latest AS (SELECT * FROM game_results
                QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY LoadedAt DESC) = 1)
SELECT League, Season, GameID, WTeamID, LTeamID, WScore, LScore, WLoc FROM latest
WHERE WScore IS NOT NULL AND LScore IS NOT NULL AND WScore > LScore AND WTeamID <> LTeamID
ORDER BY League, Season, DayNum, GameID
"""


def season_end_ratings(games, k, adv, init=1500.0):
    out = {}
    for league, rows in games.groupby("League", sort=False):
        r, season = {}, None
        for g in rows.itertuples():
            if g.Season != season:
                if season is not None:
                    out.update({(league, season, t): v for t, v in r.items()})
                r = {t: init + 0.75 * (v - init) for t, v in r.items()}
                season = g.Season
            h = adv if g.WLoc == "H" else (-adv if g.WLoc == "A" else 0.0)
            rw, rl = r.get(g.WTeamID, init), r.get(g.LTeamID, init)
            e = 1 / (1 + 10 ** ((rl - (rw + h)) / 400))
            d = k * math.log1p(g.WScore - g.LScore) / 2 * (1 - e)
            r[g.WTeamID], r[g.LTeamID] = rw + d, rl - d
        out.update({(league, season, t): v for t, v in r.items()})
    return out


def test_grid_search_matches_brute_force(spark, sf01):
    games = duck(sf01, GAMES)
    tourney = duck(sf01, "SELECT League, Season, WTeamID, LTeamID FROM tourney_results")
    got = {(r.k, r.home_adv): r for r in reports.elo_parameter_search(spark, sf01).collect()}
    assert len(got) == 16
    losses = {}
    for k in (10.0, 20.0, 30.0, 40.0):
        for adv in (0.0, 50.0, 100.0, 150.0):
            elo = season_end_ratings(games, k, adv)
            ll = []
            for t in tourney.itertuples():
                w, l_ = elo.get((t.League, t.Season, t.WTeamID)), elo.get((t.League, t.Season, t.LTeamID))
                if w is not None and l_ is not None:
                    ll.append(-math.log(1 / (1 + 10 ** ((l_ - w) / 400))))
            losses[(k, adv)] = sum(ll) / len(ll)
            assert got[(k, adv)].Games == len(ll)
            assert got[(k, adv)].LogLoss == pytest.approx(losses[(k, adv)], rel=1e-9)
    best = min(losses.values())
    assert {key for key, r in got.items() if r.Best} == {key for key, v in losses.items() if v == best}
