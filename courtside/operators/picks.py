"""Filling in a tournament bracket so that it is expected to score most points in a pool."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import is_usable_pred
from courtside.operators.bracket import seed_holders
from courtside.operators.predictions import latest_per_id

#: Brackets whose expected points differ by less are equally good.
EQUAL = 1e-9


def best_bracket(slots: list[tuple], holders: dict[str, int], lower_wins: dict[tuple[int, int], float]) -> list[tuple]:
    """``(slot, round, team, chance to win it, slots from the team's seed to here)`` for each slot that a team can reach.

    ``slots`` are (slot, round, source, source), where a source is another slot or a seed.
    A right pick earns 2 to the round.  For each team, the best points of the slot's part of
    the bracket are known once those of its two sources are; picks are then read from the top.
    """
    table: dict[str, dict[int, tuple]] = {}  # slot: team: chance, best points below and here, length of path
    sources, names = {}, {s[0] for s in slots}
    for slot, number, *pair in sorted(slots, key=lambda s: (s[1], s[0])):
        sides = [table.get(s, {}) if s in names else {holders[s]: (1.0, 0.0, 0)} if s in holders else {} for s in pair]
        sources[slot], table[slot] = (number, pair), {}
        for own, other in (sides, sides[::-1]):
            unopposed = max(0.0, 1 - sum(chance for chance, _, _ in other.values()))
            rest = max((points for _, points, _ in other.values()), default=0.0)
            for team, (there, points, path) in own.items():
                beats = sum(chance * (lower_wins.get((team, o), 0.5) if team < o else 1 - lower_wins.get((o, team), 0.5))
                            for o, (chance, _, _) in other.items())
                wins = there * (beats + unopposed)
                table[slot][team] = (wins, 2**number * wins + points + rest, path + 1)
    fed = {s for _, pair in sources.values() for s in pair}
    todo, picks = [(slot, None) for slot in sources if slot not in fed], []
    while todo:
        slot, team = todo.pop()
        teams, (number, pair) = table.get(slot, {}), sources.get(slot, (0, ()))
        if not teams:
            continue
        if team not in teams:  # free to choose: the team above comes from the other side
            best = max(points for _, points, _ in teams.values())
            team = min(t for t, (_, points, _) in teams.items() if points >= best - EQUAL)
        picks.append((slot, number, team, teams[team][0], teams[team][2]))
        todo += [(s, team) for s in pair]
    return picks


def bracket_picks(slots: DataFrame, seeds: DataFrame, submissions: DataFrame, tourney: DataFrame, season: int) -> DataFrame:
    """The best bracket of every prediction file for every league of ``season``, each pick marked against the games played.

    A file's bracket of one league is one row: its slots, its seeded teams and the file's
    answers for pairs of them, all bounded by the size of a bracket.
    """
    own = F.col("Season") == season
    slots, held = slots.filter(own).dropDuplicates(["League", "Slot"]), seed_holders(seeds.filter(own))
    brackets = (slots.groupBy("League").agg(F.collect_list(F.struct("Slot", "Round", "StrongSeed", "WeakSeed")).alias("_slots"))
                .join(held.filter("Seed IS NOT NULL").groupBy("League").agg(F.collect_list(F.struct("Seed", "TeamID")).alias("_held")), "League"))
    parts = F.split("ID", "_")
    answers = (latest_per_id(submissions.filter(F.col("ID").rlike(f"^{season}_[0-9]+_[0-9]+$"))).filter(is_usable_pred("Pred"))
               .select("SubmissionID", parts[1].cast("long").alias("_low"), parts[2].cast("long").alias("_high"), "Pred").filter("_low < _high"))
    one, two = (held.select("League", F.col("TeamID").alias(c)) for c in ("_low", "_high"))
    known = (answers.join(one, "_low").join(two, ["League", "_high"])
             .groupBy("SubmissionID", "League").agg(F.collect_list(F.struct("_low", "_high", "Pred")).alias("_known")))
    # Every file fills in every bracket, so this product is the result's own size.
    sheets = submissions.select("SubmissionID").distinct().crossJoin(brackets).join(known, ["SubmissionID", "League"], "left")

    def fill_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False, name=None):
                file, league, games, teams, chances = r
                games = [(g["Slot"], g["Round"], g["StrongSeed"], g["WeakSeed"]) for g in games]
                chances = {(c["_low"], c["_high"]): c["Pred"] for c in (chances if chances is not None else ())}
                found += [(file, league, *p) for p in best_bracket(games, {t["Seed"]: t["TeamID"] for t in teams}, chances)]
            yield pd.DataFrame(found, columns=["SubmissionID", "League", "Slot", "Round", "Pick", "WinProb", "_path"])

    picked = sheets.mapInPandas(fill_in, "SubmissionID string, League string, Slot string, Round int, Pick long, WinProb double, _path int")
    won = tourney.filter(own).groupBy("League", F.col("WTeamID").alias("Pick")).agg(F.count(F.lit(1)).alias("_won"))
    return picked.join(won, ["League", "Pick"], "left").select(
        "SubmissionID", "League", "Slot", "Round", "Pick", "WinProb", (F.coalesce("_won", F.lit(0)) >= F.col("_path")).alias("Correct"))


def bracket_points(picks: DataFrame) -> DataFrame:
    """``Expected`` and ``Earned`` points of each file over all its brackets."""
    worth = F.pow(F.lit(2.0), F.col("Round"))
    return picks.groupBy("SubmissionID").agg(F.sum(worth * F.col("WinProb")).alias("Expected"),
                                             F.sum(worth * F.col("Correct").cast("int")).alias("Earned"))
