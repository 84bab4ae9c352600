"""Margin-weighted Elo ratings carried across seasons.

Ratings form one sequential recurrence per rating pool (a league): every
game reads both teams' current ratings, and ratings carry from season to
season.  No partitioning by team or season gives the right answer, so the
plan is:

1. project each game to the eight values the recurrence needs, with the
   venue bonus ``h`` and the margin step computed as JVM expressions;
2. hash-partition by ``League`` and sort within partitions by
   (League, Season, DayNum, GameID) - Spark's external sort, which spills;
3. fold over the sorted stream with ``mapInArrow``.  The fold streams Arrow
   batches and holds one float per team of the current league, never the
   games themselves.

Leagues are independent, so they spread over tasks; one league is one task
(a sequential recurrence cannot be split), which is why the fold carries
only the projected columns.

Recurrence, for a winner W and loser L::

    season opens: R[t] = init + carry * (R[t] - init) for every known team
    E    = 1 / (1 + 10 ** ((R[L] - (R[W] + h)) / 400))
    step = k * ln(1 + margin) / 2
    R[W] += step * (1 - E);  R[L] -= step * (1 - E)

An unseen team starts at ``init``.  At each season's end every team seen
so far in the league gets a row, idle teams included.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import venue_adjustment
from courtside.session import checkpoint_root, fresh_folder

ELO_SCHEMA = "League string, Season int, TeamID bigint, Elo double"
GAME_LOG_SCHEMA = ("GameID bigint, League string, Season int, DayNum int, WTeamID bigint, "
                   "LTeamID bigint, EloW_before double, EloL_before double, Expected double, "
                   "Moved double")

GRID_SCHEMA = "k double, home_adv double, " + ELO_SCHEMA

_ELO_ARROW = pa.schema([("League", pa.string()), ("Season", pa.int32()),
                        ("TeamID", pa.int64()), ("Elo", pa.float64())])
_GRID_ARROW = pa.schema([("k", pa.float64()), ("home_adv", pa.float64())] + list(zip(
    _ELO_ARROW.names, _ELO_ARROW.types)))
_LOG_ARROW = pa.schema([("GameID", pa.int64()), ("League", pa.string()), ("Season", pa.int32()),
                        ("DayNum", pa.int32()), ("WTeamID", pa.int64()), ("LTeamID", pa.int64()),
                        ("EloW_before", pa.float64()), ("EloL_before", pa.float64()),
                        ("Expected", pa.float64()), ("Moved", pa.float64())])

_KIND_STATE = 0
_KIND_GAME = 1
_FLUSH_ROWS = 65536


def rating_inputs(games: DataFrame) -> DataFrame:
    """The projected game stream the fold consumes (one row per game).

    ``Venue`` is +1 / -1 / 0 for a winner at home / away / elsewhere and
    ``Base`` is ln(1 + margin) / 2; the fold scales them by each parameter
    set's home advantage and k.
    """
    return games.select(
        "League", "Season", F.lit(_KIND_GAME).alias("Kind"), "DayNum", "GameID",
        "WTeamID", "LTeamID", venue_adjustment("WLoc", 1.0).alias("Venue"),
        (F.log1p(F.abs(F.col("WScore") - F.col("LScore"))) / 2.0).alias("Base"),
        F.lit(None).cast("double").alias("StateElo"),
    )


def state_inputs(state: DataFrame) -> DataFrame:
    """Saved season-end ratings as stream rows that seed the fold."""
    return state.select(
        "League", "Season", F.lit(_KIND_STATE).alias("Kind"), F.lit(-1).alias("DayNum"),
        F.lit(None).cast("bigint").alias("GameID"), F.col("TeamID").alias("WTeamID"),
        F.lit(None).cast("bigint").alias("LTeamID"), F.lit(0.0).alias("Venue"),
        F.lit(0.0).alias("Base"), F.col("Elo").alias("StateElo"),
    )


def _listed(column: pa.Array) -> list:
    """The column's values as Python objects; nulls need the slow way of converting each value by itself."""
    if column.null_count == len(column):
        return [None] * len(column)
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def _make_fold(params: list, emit_games: bool, tagged: bool):
    """Build the partition fold for one or more (k, home_adv, init, carry) parameter sets."""
    params = [tuple(float(x) for x in p) for p in params]
    schema = _LOG_ARROW if emit_games else (_GRID_ARROW if tagged else _ELO_ARROW)

    def fold(batches):
        league = None
        season = None
        from_state = False
        books = [dict() for _ in params]
        out: dict = {name: [] for name in schema.names}

        def close_season():
            if emit_games or league is None or season is None or from_state:
                return
            for (k, adv, _, _), ratings in zip(params, books):
                for team, value in ratings.items():
                    if tagged:
                        out["k"].append(k)
                        out["home_adv"].append(adv)
                    out["League"].append(league)
                    out["Season"].append(season)
                    out["TeamID"].append(team)
                    out["Elo"].append(value)

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            cols = {name: _listed(batch[name]) for name in batch.schema.names}
            lg, ss, kind, day, gid = cols["League"], cols["Season"], cols["Kind"], cols["DayNum"], cols["GameID"]
            wt, lt, venue, base, se = cols["WTeamID"], cols["LTeamID"], cols["Venue"], cols["Base"], cols["StateElo"]
            for i in range(len(lg)):
                if lg[i] != league:
                    close_season()
                    league, season, from_state = lg[i], None, False
                    books = [dict() for _ in params]
                if kind[i] == _KIND_STATE:
                    season, from_state = ss[i], True
                    for ratings in books:
                        ratings[wt[i]] = se[i]
                    continue
                if ss[i] != season:
                    close_season()
                    for (_, _, init, carry), ratings in zip(params, books):
                        for team in ratings:
                            ratings[team] = init + carry * (ratings[team] - init)
                    season, from_state = ss[i], False
                w, l_ = wt[i], lt[i]
                for (k, adv, init, _), ratings in zip(params, books):
                    rw = ratings.get(w, init)
                    rl = ratings.get(l_, init)
                    expected = 1.0 / (1.0 + 10.0 ** ((rl - (rw + venue[i] * adv)) / 400.0))
                    moved = k * base[i] * (1.0 - expected)
                    ratings[w] = rw + moved
                    ratings[l_] = rl - moved
                if emit_games:
                    out["GameID"].append(gid[i])
                    out["League"].append(league)
                    out["Season"].append(season)
                    out["DayNum"].append(day[i])
                    out["WTeamID"].append(w)
                    out["LTeamID"].append(l_)
                    out["EloW_before"].append(rw)
                    out["EloL_before"].append(rl)
                    out["Expected"].append(expected)
                    out["Moved"].append(moved)
            if len(out["League"]) >= _FLUSH_ROWS:
                yield flush()
        close_season()
        if len(out["League"]):
            yield flush()

    return fold


def _run_fold(stream: DataFrame, params: list, emit_games: bool = False, tagged: bool = False) -> DataFrame:
    spark = stream.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (stream.repartition(parts, "League")
               .sortWithinPartitions("League", "Season", "Kind", "DayNum", "GameID"))
    schema = GAME_LOG_SCHEMA if emit_games else (GRID_SCHEMA if tagged else ELO_SCHEMA)
    return ordered.mapInArrow(_make_fold(params, emit_games, tagged), schema)


def elo_ratings(games: DataFrame, k: float = 20.0, home_adv: float = 100.0,
                init: float = 1500.0, carry: float = 0.75,
                state: DataFrame | None = None) -> DataFrame:
    """Season-end ratings ``(League, Season, TeamID, Elo)`` for current valid games.

    ``state`` optionally holds saved season-end ratings of each league's last
    finished season; the fold starts from them and only ``games`` of later
    seasons should be passed.
    """
    stream = rating_inputs(games)
    if state is not None:
        stream = stream.unionByName(state_inputs(state))
    return _run_fold(stream, [(k, home_adv, init, carry)])


def elo_ratings_grid(games: DataFrame, grid: list[tuple[float, float]], init: float = 1500.0,
                     carry: float = 0.75) -> DataFrame:
    """Season-end ratings for several (k, home_adv) pairs in one sorted pass over the games."""
    return _run_fold(rating_inputs(games), [(k, h, init, carry) for k, h in grid], tagged=True)


def elo_game_log(games: DataFrame, k: float = 20.0, home_adv: float = 100.0,
                 init: float = 1500.0, carry: float = 0.75) -> DataFrame:
    """One row per game: both ratings before it, the winner's expectation and points moved."""
    return _run_fold(rating_inputs(games), [(k, home_adv, init, carry)], emit_games=True)


def rating_forecast(tourney: DataFrame, elo: DataFrame, keys: tuple = ()) -> DataFrame:
    """Rating-only probability that each tournament winner wins (venue ignored).

    ``keys`` names extra columns of ``elo`` (such as a parameter set) that
    the lookups must match as well.
    """
    keys = list(keys)
    we = elo.select(*keys, "League", "Season", F.col("TeamID").alias("WTeamID"), F.col("Elo").alias("EloW"))
    le = elo.select(*keys, "League", "Season", F.col("TeamID").alias("LTeamID"), F.col("Elo").alias("EloL"))
    games = tourney.select("GameID", "League", "Season", "WTeamID", "LTeamID")
    # With parameter keys the winner lookup fans each game out to its rated parameter sets.
    how = "inner" if keys else "left"
    return (games.join(we, ["League", "Season", "WTeamID"], how)
            .join(le, [*keys, "League", "Season", "LTeamID"], how)
            .select(*keys, "GameID", "League", "Season", "WTeamID", "LTeamID", "EloW", "EloL",
                    (1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("EloL") - F.col("EloW")) / 400.0))).alias("ProbW")))


def elo_parameter_search(games: DataFrame, tourney: DataFrame, ks=(10.0, 20.0, 30.0, 40.0),
                         home_advs=(0.0, 50.0, 100.0, 150.0), init: float = 1500.0) -> DataFrame:
    """Tournament log loss of season-end ratings for every (k, home_adv) pair; best pairs flagged."""
    grid = [(float(k), float(h)) for k in ks for h in home_advs]
    elo = elo_ratings_grid(games, grid, init)
    fc = rating_forecast(tourney, elo, keys=("k", "home_adv")).filter(F.col("ProbW").isNotNull())
    scores = fc.groupBy("k", "home_adv").agg(F.count(F.lit(1)).alias("Games"),
                                             F.avg(-F.log("ProbW")).alias("LogLoss"))
    # One row per parameter pair, so the global window holds only the grid.
    best = F.min("LogLoss").over(Window.partitionBy())
    return scores.select("k", "home_adv", "Games", "LogLoss", (F.col("LogLoss") == best).alias("Best"))


def elo_ratings_resumable(games: DataFrame, state_dir: str, k: float = 20.0,
                          home_adv: float = 100.0, init: float = 1500.0, carry: float = 0.75,
                          stop_after_season: int | None = None) -> DataFrame:
    """Season-end ratings kept in ``state_dir``, resuming from each league's last stored season.

    ``state_dir`` holds the season-end rows written so far, partitioned by
    League and Season.  A run takes each league's last finished season as the
    starting state and folds only later games, one season at a time: every
    season is saved before the next one starts, so a run that is killed loses at
    most the season it was in.  ``stop_after_season`` ends the run after that
    season.

    A run reads the saved state once, and the games once: those it needs are first
    stored by season, so each season reads its own games and its starting ratings.
    """
    spark = games.sparkSession
    checkpoint_root(spark)
    stored = _read_state(spark, state_dir)
    todo = games
    if stored is not None:
        done = stored.groupBy("League").agg(F.max("Season").alias("_done")).checkpoint(eager=True)
        todo = (games.join(done, "League", "left")
                .filter(F.col("_done").isNull() | (F.col("Season") > F.col("_done"))).drop("_done"))
    if stop_after_season is not None:
        todo = todo.filter(F.col("Season") <= stop_after_season)
    by_season = fresh_folder(spark, "rating-games")
    todo = todo.select("League", "Season", "DayNum", "GameID", "WTeamID", "LTeamID", "WLoc", "WScore", "LScore")
    todo.write.partitionBy("Season").parquet(by_season)
    todo = spark.read.schema(todo.schema).parquet(by_season)
    state = None if stored is None else last_stored_season(stored).checkpoint(eager=True)
    seasons = sorted(r[0] for r in todo.select("Season").distinct().collect())
    for season in seasons:
        fresh = elo_ratings(todo.filter(F.col("Season") == season), k, home_adv, init, carry, state=state).checkpoint(eager=True)
        (fresh.repartition("League", "Season").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("League", "Season").parquet(state_dir))
        if state is not None:  # leagues without games in this season keep their ratings
            idle = state.join(fresh.select("League").distinct(), "League", "left_anti")
            fresh = fresh.unionByName(idle).checkpoint(eager=True)
        state = fresh
    return _read_state(spark, state_dir) if seasons else stored


def last_stored_season(stored: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Each league's rows of its last stored season (before ``before.FirstSeason`` when given).

    The per-league season bound is a small aggregate joined back, so no
    window has to hold a league's rows.
    """
    rows = stored
    if before is not None:
        rows = rows.join(before.select("League", "FirstSeason"), "League").filter(
            F.col("Season") < F.col("FirstSeason")).drop("FirstSeason")
    last = rows.groupBy("League").agg(F.max("Season").alias("_last"))
    return rows.join(last, "League").filter(F.col("Season") == F.col("_last")).drop("_last")


def _read_state(spark, state_dir: str) -> DataFrame | None:
    try:
        df = spark.read.schema(ELO_SCHEMA).parquet(state_dir)
    except Exception as exc:  # a missing folder means nothing is stored yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return df.select("League", "Season", "TeamID", "Elo")
