"""Best brackets against every possible one, and the marks of prediction files."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from courtside.operators.bracket import bracket_chances
from courtside.operators.picks import best_bracket
from courtside.plans import forecasts
from courtside.plans.inputs import Inputs

SLOTS = [("W04", 0, "W04a", "W04b"), ("R1W1", 1, "W01", "W04"), ("R1W2", 1, "W02", "W03"), ("R2", 2, "R1W1", "R1W2")]


def _all_brackets(holders):
    names = [s[0] for s in SLOTS]
    for teams in itertools.product([None, *holders.values()], repeat=len(SLOTS)):
        picked = dict(zip(names, teams))
        there = {slot: {picked[x] if x in names else holders.get(x) for x in pair} - {None} for slot, _, *pair in SLOTS}
        if all(picked[slot] in (there[slot] or {None}) for slot in names):
            yield picked


@pytest.mark.parametrize("missing", [(), ("W03",), ("W04a", "W04b"), ("W02", "W03")])
def test_best_of_all_brackets(spark, missing):
    holders = {s: t for s, t in {"W01": 14, "W02": 12, "W03": 13, "W04a": 11, "W04b": 15}.items() if s not in missing}
    slots = spark.createDataFrame([("M", s, r, a, b) for s, r, a, b in SLOTS], "League string, Slot string, Round int, StrongSeed string, WeakSeed string")
    seeds = spark.createDataFrame([("M", s, t) for s, t in holders.items()], "League string, Seed string, TeamID bigint")
    draw = random.Random(4)
    for chances in ({}, {p: draw.random() for p in itertools.combinations(range(11, 16), 2)}):
        preds = spark.createDataFrame([(*k, v) for k, v in chances.items()], "Team1 bigint, Team2 bigint, Pred double")
        reach = {(r.TeamID, r.Round): r.Prob for r in bracket_chances(slots, seeds, preds).collect()}
        wins = lambda slot, number, team: reach.get((team, number + 1), 0.0) if team else 0.0
        points = lambda picked: sum(2**n * wins(s, n, picked[s]) for s, n, *_ in SLOTS)
        every = list(_all_brackets(holders))
        most = max(map(points, every))
        order = [s[0] for s in sorted(SLOTS, key=lambda s: -s[1])]
        want = min((b for b in every if points(b) > most - 1e-9), key=lambda b: [b[s] or 0 for s in order])
        got = best_bracket(SLOTS, holders, chances)
        assert {slot: team for slot, _, team, _, _ in got} == {s: t for s, t in want.items() if t}
        assert all(chance == pytest.approx(wins(slot, n, team)) for slot, n, team, chance, _ in got)


def test_files_are_marked(spark, sf001, odd, scratch):
    for folder in (sf001, odd):
        out = f"{scratch}/{folder.split('/')[-1]}"
        rows = forecasts.bracket_picks(spark, folder, output=out)
        assert rows.groupBy("SubmissionID", "League", "Slot").count().filter("count > 1").count() == 0
        points = spark.read.parquet(f"{out}/points")
        assert points.count() == Inputs(spark, folder).submissions.select("SubmissionID").distinct().count() > 0
        assert points.filter("Expected <= 0 OR Earned < 0").count() == 0
        assert rows.filter(~F.col("WinProb").between(0, 1)).count() == 0
