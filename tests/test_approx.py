"""Approximate and sampling jobs, checked against exact brute-force answers."""

import math

import pandas as pd

from courtside.plans import reports
from oracle import duck, team_rank_lists

CURRENT = """
WITH latest AS (SELECT * FROM game_results
                QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY LoadedAt DESC) = 1)
SELECT * FROM latest WHERE WScore IS NOT NULL AND LScore IS NOT NULL AND WScore > LScore
  AND WTeamID <> LTeamID
"""


def _within_rank(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= tol for p in positions)


def test_margin_quantiles(spark, sf01):
    games = duck(sf01, CURRENT)
    games["m"] = games.WScore - games.LScore
    got = reports.margin_quantiles_approx(spark, sf01).toPandas()
    for r in got.itertuples():
        vals = sorted(games[(games.League == r.League) & (games.Season == r.Season)].m)
        assert r.Games == len(vals)
        assert r.P10 <= r.P50 <= r.P90
        for q, v in ((0.1, r.P10), (0.5, r.P50), (0.9, r.P90)):
            assert _within_rank(vals, v, q), (r, q)


def test_opponent_counts(spark, odd):
    games = duck(odd, CURRENT)
    pairs = pd.concat([games[["League", "WTeamID", "LTeamID"]].set_axis(["League", "T", "O"], axis=1),
                       games[["League", "LTeamID", "WTeamID"]].set_axis(["League", "T", "O"], axis=1)])
    exact = pairs.groupby(["League", "T"]).agg(Games=("O", "size"), Opp=("O", "nunique"))
    got = reports.opponent_count_approx(spark, odd).toPandas().set_index(["League", "TeamID"])
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        g = got.loc[key]
        assert g.Games == row.Games
        if row.Opp < 100:
            assert g.Opponents == row.Opp
        else:
            assert abs(g.Opponents - row.Opp) <= 0.05 * row.Opp


def test_ranking_median(spark, sf01):
    exact = team_rank_lists(sf01)
    got = reports.ranking_median_approx(spark, sf01).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        vals = exact[(r.League, r.Season, r.TeamID)]
        assert r.Rows == len(vals)
        assert _within_rank(vals, r.MedianRank, 0.5)


def test_stratified_sample_bounds_and_reproducible(spark, odd):
    games = duck(odd, CURRENT)
    n = games.groupby(["League", "Season"]).size()
    a = reports.stratified_game_sample(spark, odd).toPandas()
    b = reports.stratified_game_sample(spark, odd).toPandas()
    assert sorted(a.GameID) == sorted(b.GameID)
    assert a.GameID.is_unique and set(a.GameID) <= set(games.GameID)
    got = a.groupby(["League", "Season"]).size()
    for key, total in n.items():
        k = got.get(key, 0)
        assert 1 <= k <= total
        assert abs(k - 0.01 * total) <= 1 + 3 * math.sqrt(0.01 * total)
