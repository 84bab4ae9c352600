"""Forecast jobs against SQL, brute force and their laws."""

import itertools
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import bracket, opponents, pregame
from courtside.plans import forecasts, forecasts_sql
from courtside.plans.features import game_efficiency
from courtside.plans.inputs import Inputs
from oracle import assert_same, duck
from test_cases import games_df


@pytest.mark.parametrize("name", ["pregame_features", "common_opponent_report", "comparable_team_seasons"])
def test_job_matches_sql(spark, sf01, odd, name):
    for folder in (sf01, odd):
        assert_same(getattr(forecasts, name)(spark, folder), duck(folder, getattr(forecasts_sql, name.upper())))


def test_later_games_and_rankings_change_nothing(spark, odd):
    inp = Inputs(spark, odd)
    season, day = 2015, 60
    later = (F.col("Season") > season) | (F.col("Season") == season) & (F.col("DayNum") >= day)
    swapped = inp.games.filter(later).select(*[
        F.col({"WTeamID": "LTeamID", "LTeamID": "WTeamID"}.get(c, c)).alias(c) for c in inp.games.columns])
    changed = inp.games.filter(~later).unionByName(swapped)
    ranks = inp.ordinals.withColumn("OrdinalRank", F.when(
        (F.col("Season") == season) & (F.col("RankingDayNum") >= day), 999).otherwise(F.col("OrdinalRank")))
    keep = lambda df: df.filter((F.col("Season") == season) & (F.col("DayNum") <= day)).drop("Team1Won", "Venue1")
    assert_same(keep(pregame.pregame_features(changed, ranks)), keep(pregame.pregame_features(inp.games, inp.ordinals)).toPandas())


def test_forecast_beats_a_coin_and_ignores_the_season_itself(spark, sf01):
    known = forecasts.pregame_features(spark, sf01)
    got = forecasts.regular_season_forecast(spark, sf01)
    own = known.filter("Season = 2026")
    assert got.count() == own.count()
    p = F.when(F.col("Team1Won"), F.col("Pred")).otherwise(1 - F.col("Pred"))
    assert got.join(own.select("GameID", "Team1Won"), "GameID").agg(F.avg(-F.log(p))).first()[0] < 0.95 * math.log(2)
    turned = known.withColumn("Team1Won", (F.col("Season") == 2026) != F.col("Team1Won"))
    assert_same(pregame.season_forecast(turned, 2026), got.toPandas(), rel=1e-6)
    assert pregame.season_forecast(known, 2003).select("Pred").distinct().collect() == [(0.5,)]


def test_adjusted_efficiency_equals_the_exact_solution(spark, odd):
    rows = forecasts.opponent_adjusted_efficiency(spark, odd).collect()
    got = {(r.League, r.Season, r.TeamID): r for r in rows}
    eff = game_efficiency(spark, odd).select("GameID", "W_OE", "L_OE")
    games = defaultdict(list)
    for g in Inputs(spark, odd).games.select("GameID", "League", "Season", "WTeamID", "LTeamID").join(eff, "GameID").collect():
        games[g.League, g.Season].append(g)
    assert len(got) == len(rows)
    for (league, season), played in games.items():
        teams = sorted({t for g in played for t in (g.WTeamID, g.LTeamID)})
        seen = [x for g in played for x in ((g.WTeamID, g.LTeamID, g.W_OE), (g.LTeamID, g.WTeamID, g.L_OE)) if x[2] is not None]
        a = np.zeros((len(seen), 2 * len(teams)))
        for i, (one, two, _) in enumerate(seen):
            a[i, teams.index(one)] = a[i, len(teams) + teams.index(two)] = 1
        y = np.array([x[2] for x in seen], float)
        exact = y.mean() + np.linalg.lstsq(a, y - y.mean(), rcond=None)[0] if len(seen) else None
        for i, t in enumerate(teams):
            r = got.pop((league, season, t))
            assert r.Games == sum(t in (g.WTeamID, g.LTeamID) for g in played)
            if exact is None:
                assert r.AdjOE is None and r.AdjDE is None
            else:
                assert abs(r.AdjOE - exact[i]) < 1e-4 and abs(r.AdjDE - exact[len(teams) + i]) < 1e-4
    assert not got


def test_adjusted_efficiency_of_separate_groups(spark):
    games = [(1, 2024, 1, 1, 80, 2, 70, "N"), (2, 2024, 2, 2, 75, 1, 60, "N"), (3, 2024, 1, 5, 90, 6, 50, "N")]
    rows = {r.TeamID: r for r in opponents.opponent_adjusted_efficiency(games_df(spark, games)).collect()}
    a, y, teams = [], [], [1, 2, 5, 6]
    for _, _, _, w, ws, l_, ls, _ in games:
        for one, two, score in ((w, l_, ws), (l_, w, ls)):
            a.append([float(t == one) for t in teams] + [float(t == two) for t in teams])
            y.append(100 * score / (50 - 10 + 12 + 0.44 * 15))
    exact = np.mean(y) + np.linalg.pinv(np.array(a)) @ (np.array(y) - np.mean(y))
    assert [rows[t].AdjOE for t in teams] + [rows[t].AdjDE for t in teams] == pytest.approx(exact.tolist())


def _played_out(slots, holders, chance):
    """Every possible outcome of every game of one league's bracket, one after the other."""
    reach, last = defaultdict(float), max(s.Round for s in slots)
    ordered = sorted(slots, key=lambda s: s.Round)

    def play(i, weight, winners):
        if i == len(ordered):
            return
        s = ordered[i]
        teams = [winners[x] if x in winners else holders.get(x) for x in (s.StrongSeed, s.WeakSeed)]
        there = [t for t in teams if t is not None]
        for t in there:
            reach[t, s.Round] += weight
        if not there:
            play(i + 1, weight, winners | {s.Slot: None})
        for t in there:
            p = weight * (1 if len(there) == 1 else chance(t, sum(there) - t))
            if s.Round == last:
                reach[t, last + 1] += p
            play(i + 1, p, winners | {s.Slot: t})

    play(0, 1.0, {})
    return dict(reach)


def test_bracket_chances_equal_all_outcomes(spark):
    seeds = [("M", "W01", 11), ("M", "W02", 12), ("M", "W03", 13), ("M", "W04a", 14), ("M", "W04b", 15), ("M", "W02", 10),
             ("M", "W03", 19), ("M", "W09", 19), ("N", "W01", 21), ("N", "W03", 23), ("N", None, 24)]
    slots = [("M", "W04", 0, "W04a", "W04b"), ("M", "R1W1", 1, "W01", "W04"), ("M", "R1W2", 1, "W02", "W03"), ("M", "R2", 2, "R1W1", "R1W2"),
             ("N", "R1W1", 1, "W01", "W04"), ("N", "R1W2", 1, "W02", "W03"), ("N", "R2", 2, "R1W1", "R1W2")]
    preds = [(a, b, 0.1 + 0.07 * ((a * b) % 11)) for a, b in itertools.combinations(range(10, 25), 2) if (a + b) % 5]
    chance = lambda a, b: {x[:2]: x[2] for x in preds}.get((a, b), None) if a < b else None

    def beats(a, b):
        p = chance(min(a, b), max(a, b))
        p = 0.5 if p is None else p
        return p if a < b else 1 - p

    slots = spark.createDataFrame(slots, "League string, Slot string, Round int, StrongSeed string, WeakSeed string")
    rows = bracket.bracket_chances(slots, spark.createDataFrame(seeds, "League string, Seed string, TeamID bigint"),
                                   spark.createDataFrame(preds, "Team1 bigint, Team2 bigint, Pred double")).collect()
    holders = {"M": {"W01": 11, "W02": 10, "W03": 13, "W04a": 14, "W04b": 15}, "N": {"W01": 21, "W03": 23}}
    want = {(league, *k): v for league in "MN" for k, v in _played_out(
        [s for s in slots.collect() if s.League == league], holders[league], beats).items()}
    assert {(r.League, r.TeamID, r.Round): r.Prob for r in rows} == pytest.approx(want)
    assert {(r.TeamID, r.Seed) for r in rows} == {(t, s) for league in holders.values() for s, t in league.items()}


def test_bracket_of_the_target_season(spark, sf01, scratch):
    rows = forecasts.bracket_simulation(spark, sf01, rounds=10, step=0.3, output=f"{scratch}/out").toPandas()
    assert not rows.duplicated(["League", "TeamID", "Round"]).any()
    titles = rows[rows.Round == rows.groupby("League").Round.transform("max")].groupby("League").Prob.sum()
    assert np.allclose(titles, 1)
    ordered = rows.sort_values("Round").groupby(["League", "TeamID"]).Prob
    assert (ordered.first() == 1).all() and (ordered.diff().fillna(0) <= 1e-12).all()
    assert os.listdir(f"{scratch}/out/predictions")
    unplaced = {(r.League, r.TeamID) for r in spark.read.parquet(f"{scratch}/out/unplaced").collect()}
    assert not unplaced & set(zip(rows.League, rows.TeamID))
