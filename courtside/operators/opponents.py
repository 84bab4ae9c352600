"""Comparing teams through their opponents: shared opponents, and efficiency adjusted for the schedule."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.efficiency import with_efficiency
from courtside.operators.games import team_games


def common_opponents(requests: DataFrame, games: DataFrame) -> DataFrame:
    """For each request (``RowSeq``, ``ID``, ``Season``, ``Team1``, ``Team2``): both teams' results against shared opponents.

    Each team's results are first summed up by opponent.  A request then looks up its
    first team's opponents and, for each, the second team's results against them.
    """
    met = (team_games(games).groupBy("Season", "TeamID", "OppID")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if("Won").alias("won"), F.sum(F.col("Score") - F.col("OppScore")).alias("margin")))
    side = lambda i: met.select("Season", F.col("TeamID").alias(f"Team{i}"), "OppID", *[F.col(c).alias(f"{c}{i}") for c in ("n", "won", "margin")])
    shared = (requests.select("RowSeq", "Season", "Team1", "Team2").join(side(1), ["Season", "Team1"])
              .join(side(2), ["Season", "Team2", "OppID"]).groupBy("RowSeq")
              .agg(F.count(F.lit(1)).alias("_shared"), *[F.sum(f"{c}{i}").alias(f"{c}{i}") for i in (1, 2) for c in ("n", "won", "margin")]))
    direct = met.select("Season", F.col("TeamID").alias("Team1"), F.col("OppID").alias("Team2"), F.col("n").alias("_met"), F.col("won").alias("_beat"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    results = [c for i in (1, 2) for c in (
        count(f"n{i}").alias(f"Games_{i}"), (F.col(f"won{i}") / F.col(f"n{i}")).alias(f"WinRate_{i}"),
        (F.col(f"margin{i}") / F.col(f"n{i}")).alias(f"AvgMargin_{i}"))]
    return (requests.join(shared, "RowSeq", "left").join(direct, ["Season", "Team1", "Team2"], "left")
            .select("ID", count("_shared").alias("CommonOpponents"), *results, count("_met").alias("Meetings"),
                    count("_beat").alias("MeetingsWon_1")))


def least_squares_ratings(attack: np.ndarray, defence: np.ndarray, n: np.ndarray, total: np.ndarray, teams: int) -> np.ndarray:
    """Attack and defence strengths that fit the sums ``total`` of ``n`` observations per pair best.

    Conjugate gradients on the normal equations.  Starting from zero they stay in
    the range of the equations, so of several solutions they reach the one with the
    smallest squares, also when the schedule falls into separate groups.
    """
    def fold(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(attack, values, teams), np.bincount(defence, values, teams)])

    strength, rest = np.zeros(2 * teams), fold(total)
    way, size = rest.copy(), rest @ rest
    goal = 1e-22 * size
    for _ in range(20 * teams):
        if size <= goal:
            break
        moved = fold(n * (way[attack] + way[teams + defence]))
        step = size / (way @ moved)
        strength += step * way
        rest -= step * moved
        size, before = rest @ rest, size
        way = rest + size / before * way
    return strength


def opponent_adjusted_efficiency(games: DataFrame) -> DataFrame:
    """Each team-season's points per 100 possessions on an average defence, and allowed to an average attack.

    Games are summed up per pair of teams first; each league-season is then solved by
    itself, holding one row per pair of teams that met.
    """
    side = lambda a, b, oe: F.struct(F.col(a).alias("TeamID"), F.col(b).alias("OppID"), F.col(oe).alias("OE"))
    seen = with_efficiency(games).select("League", "Season", F.inline(F.array(side("WTeamID", "LTeamID", "W_OE"), side("LTeamID", "WTeamID", "L_OE"))))
    pairs = seen.groupBy("League", "Season", "TeamID", "OppID").agg(
        F.count(F.lit(1)).alias("games"), F.count("OE").alias("n"), F.coalesce(F.sum("OE"), F.lit(0.0)).alias("total"))

    def solve(table: pa.Table) -> pa.Table:
        team, other, games, n, total = (table[c].to_numpy() for c in ("TeamID", "OppID", "games", "n", "total"))
        ids, attack = np.unique(team, return_inverse=True)
        defence = np.searchsorted(ids, other)
        if n.sum():
            mean = total.sum() / n.sum()
            strength = mean + least_squares_ratings(attack, defence, n, total - n * mean, len(ids))
        missing = np.full(len(ids), not n.sum())
        values = strength if n.sum() else np.zeros(2 * len(ids))
        return pa.table({"League": table["League"].take([0] * len(ids)), "Season": table["Season"].take([0] * len(ids)), "TeamID": ids,
                         "Games": np.bincount(attack, games, len(ids)).astype(np.int64),
                         "AdjOE": pa.array(values[:len(ids)], mask=missing), "AdjDE": pa.array(values[len(ids):], mask=missing)})

    return pairs.groupBy("League", "Season").applyInArrow(
        solve, "League string, Season int, TeamID bigint, Games bigint, AdjOE double, AdjDE double")
