"""What was known of every season when its tournament began.

Games arrive late and are corrected, so each season has its own view of the past: the
feed rows loaded before the season's deadline.  A row version is current from its own
arrival until the next version of the game arrives, which makes it visible to one run
of consecutive deadlines.  No game is copied for each deadline: all views are rated in
one pass, in which a team's rating is a vector with one value for each view.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import venue_adjustment
from courtside.operators.features import team_feature_table
from courtside.operators.games import is_valid_game
from courtside.operators.ratings import ELO_SCHEMA
from courtside.session import fresh_folder

#: Days from a season's day 0 to the start of its tournament.
TOURNEY_DAY = 134


def season_deadlines(calendar: DataFrame, day: int = TOURNEY_DAY) -> DataFrame:
    """One row per league with ``Deadlines``: its seasons' deadlines (midnight UTC) in rising order."""
    own = calendar.groupBy("League", "Season").agg(F.min("DayZero").alias("DayZero"))
    midnight = F.timestamp_seconds(F.unix_date(F.date_add("DayZero", day)) * F.lit(86400).cast("long"))
    deadline = F.struct(midnight.alias("At"), "Season")
    return own.groupBy("League").agg(F.array_sort(F.collect_list(deadline)).alias("Deadlines"))


def seen_games(raw: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Valid games with the views that see them.

    Adds ``Views`` (the league's number of deadlines), ``From`` and ``Until`` (the first
    view that sees the row, and the first one after that which no longer does) and ``Own``
    (the view of the row's own season, null when the calendar lacks it).  A game has a
    row for each version that some view sees; of equal copies, the last one counts, as
    the others are replaced the moment they arrive.
    """
    replaced = F.lead("LoadedAt").over(Window.partitionBy("GameID").orderBy("LoadedAt"))
    rows = raw.withColumn("_replaced", replaced).filter(is_valid_game())
    passed = lambda time: F.size(F.filter("Deadlines", lambda d: d["At"] <= time))
    own = F.array_position(F.transform("Deadlines", lambda d: d["Season"]), F.col("Season")).cast("int") - 1
    return (rows.join(deadlines, "League")
            .withColumns({"Views": F.size("Deadlines"), "From": passed(F.col("LoadedAt")),
                          "Until": F.when(F.col("_replaced").isNull(), F.size("Deadlines")).otherwise(passed(F.col("_replaced"))),
                          "Own": F.when(own >= 0, own)})
            .filter("From < Until").select(*raw.columns, "Views", "From", "Until", "Own"))


def ratings_as_seen(seen: DataFrame, k: float = 20.0, home_adv: float = 100.0, init: float = 1500.0, carry: float = 0.75) -> DataFrame:
    """Season-end ratings of every season in its own view, from the rows of ``seen_games``.

    A view reverts its ratings towards ``init`` when it sees the first game of a season.
    One league is one task, like in ``elo_ratings``; it holds a number for each team and view.
    """
    stream = seen.select("League", "Season", "DayNum", "GameID", "WTeamID", "LTeamID", "Views", "From", "Until",
                         F.coalesce("Own", F.lit(-1)).alias("Own"), venue_adjustment("WLoc", home_adv).alias("Bonus"),
                         (k * F.log1p((F.col("WScore") - F.col("LScore")).cast("double")) / 2).alias("Step"))
    columns = [c for c in stream.columns if c not in ("League", "Season", "DayNum", "GameID")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league = season = own = opened = None
        places, rated = {}, None  # rated: a row for each team, a column for each view, NaN before a team's first game

        def finished() -> Iterator[pa.RecordBatch]:
            if own is not None and own >= 0 and opened[own]:
                values = rated[:len(places), own]
                known = ~np.isnan(values)
                yield pa.record_batch([
                    pa.array([league] * int(known.sum()), pa.string()), pa.array(np.full(known.sum(), season), pa.int32()),
                    pa.array(np.array(list(places), np.int64)[known]), pa.array(values[known])], ["League", "Season", "TeamID", "Elo"])

        for batch in batches:
            games = zip(batch["League"].to_pylist(), batch["Season"].to_pylist(), *[batch[c].to_pylist() for c in columns])
            for its_league, its_season, winner, loser, views, first, until, its_own, bonus, step in games:
                if (its_league, its_season) != (league, season):
                    yield from finished()
                    if its_league != league:
                        places, rated = {}, np.full((64, views), np.nan)
                    league, season, own, opened = its_league, its_season, its_own, np.zeros(views, bool)
                if not opened[first:until].all():
                    new = np.arange(first, until)[~opened[first:until]]
                    rated[:, new] = init + carry * (rated[:, new] - init)
                    opened[new] = True
                w, l_ = places.setdefault(winner, len(places)), places.setdefault(loser, len(places))
                if len(places) > len(rated):
                    rated = np.vstack([rated, np.full_like(rated, np.nan)])
                mine, theirs = (np.where(np.isnan(r), init, r) for r in (rated[w, first:until], rated[l_, first:until]))
                moved = step * (1 - 1 / (1 + 10 ** ((theirs - mine - bonus) / 400)))
                rated[w, first:until], rated[l_, first:until] = mine + moved, theirs - moved
        yield from finished()

    parts = int(seen.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (stream.repartition(parts, "League").sortWithinPartitions("League", "Season", "DayNum", "GameID")
            .mapInArrow(fold, ELO_SCHEMA))


def features_as_seen(raw: DataFrame, calendar: DataFrame, seeds: DataFrame, conferences: DataFrame, ordinals: DataFrame | None) -> DataFrame:
    """The team feature table of every calendar season, from the feed rows that had arrived by its deadline.

    Seeds, conferences and rankings have no arrival time and are used whole.
    """
    spark, root = raw.sparkSession, fresh_folder(raw.sparkSession, "point-in-time")
    seen_games(raw, season_deadlines(calendar)).write.parquet(f"{root}/games")
    seen = spark.read.parquet(f"{root}/games")
    ratings_as_seen(seen).write.parquet(f"{root}/ratings")
    own = seen.filter("From <= Own AND Own < Until").select(*raw.columns)
    return team_feature_table(own, seeds, conferences, ordinals, elo=spark.read.parquet(f"{root}/ratings"))
