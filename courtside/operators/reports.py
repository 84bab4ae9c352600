"""Season reports over current games and tournament results.

Every report is an aggregate keyed by league, season, team or conference,
planned as partial (map-side) aggregation plus one shuffle on its key.
Windows are used only where order within a small group is the point
(a team's season, a conference's members, a league-season's teams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.games import latest_rows, team_games

TEAM_KEY = ["League", "Season", "TeamID"]


def head_to_head_records(games: DataFrame) -> DataFrame:
    """All-time record between every pair of teams that met (TeamA < TeamB)."""
    a = F.least("WTeamID", "LTeamID")
    margin = F.col("WScore") - F.col("LScore")
    return (games.select("League", "Season", "WTeamID", margin.alias("_m"),
                         a.alias("TeamA"), F.greatest("WTeamID", "LTeamID").alias("TeamB"))
            .groupBy("League", "TeamA", "TeamB")
            .agg(F.count(F.lit(1)).alias("Games"),
                 F.count_if(F.col("WTeamID") == F.col("TeamA")).alias("AWins"),
                 F.count_if(F.col("WTeamID") != F.col("TeamA")).alias("BWins"),
                 F.min("Season").alias("FirstSeason"), F.max("Season").alias("LastSeason"),
                 F.avg(F.when(F.col("WTeamID") == F.col("TeamA"), F.col("_m"))
                       .otherwise(-F.col("_m"))).alias("MeanMarginA")))


def home_away_splits(games: DataFrame) -> DataFrame:
    """Season record per team split by venue (only exact 'H' / 'A' are home or away)."""
    home_for_winner = F.col("WLoc") == "H"
    away_for_winner = F.col("WLoc") == "A"
    venue_w = F.when(home_for_winner, "H").when(away_for_winner, "A").otherwise("N")
    venue_l = F.when(home_for_winner, "A").when(away_for_winner, "H").otherwise("N")
    tg = team_games(games, {"Venue": (venue_w, venue_l)})

    def n(won, venue):
        return F.count_if((F.col("Won") == won) & (F.col("Venue") == venue))
    return tg.groupBy(*TEAM_KEY).agg(
        n(True, "H").alias("HomeWins"), n(False, "H").alias("HomeLosses"),
        n(True, "A").alias("AwayWins"), n(False, "A").alias("AwayLosses"),
        n(True, "N").alias("NeutralWins"), n(False, "N").alias("NeutralLosses"))


def overtime_summary(games: DataFrame) -> DataFrame:
    """How often games go to overtime, per league-season."""
    ot = F.col("NumOT") > 0
    return (games.groupBy("League", "Season")
            .agg(F.count(F.lit(1)).alias("Games"), F.count_if(ot).alias("OTGames"),
                 F.max("NumOT").alias("MaxOT"),
                 F.avg(F.when(ot, F.col("WScore") - F.col("LScore"))).alias("MeanMarginOT"))
            .select("League", "Season", "Games", "OTGames",
                    (F.col("OTGames") / F.col("Games")).alias("OTShare"), "MaxOT", "MeanMarginOT"))


def _season_order() -> Window:
    return Window.partitionBy(*TEAM_KEY).orderBy("DayNum", "GameID")


def rolling_team_form(games: DataFrame, last: int = 10) -> DataFrame:
    """After each game: its number in the team's season and the win share of the last ``last`` games."""
    tg = team_games(games)
    w = _season_order()
    return tg.select(
        *TEAM_KEY, "GameID", "Won", F.row_number().over(w).alias("GameNo"),
        F.avg(F.col("Won").cast("double")).over(w.rowsBetween(-(last - 1), 0)).alias("Last10WinRate"))


def win_streaks(games: DataFrame) -> DataFrame:
    """Longest winning and losing runs of each team within a season (gaps and islands)."""
    tg = team_games(games)
    w = _season_order()
    by_result = Window.partitionBy(*TEAM_KEY, "Won").orderBy("DayNum", "GameID")
    runs = (tg.withColumn("_run", F.row_number().over(w) - F.row_number().over(by_result))
            .groupBy(*TEAM_KEY, "Won", "_run").agg(F.count(F.lit(1)).alias("_len")))
    return runs.groupBy(*TEAM_KEY).agg(
        F.coalesce(F.max(F.when(F.col("Won"), F.col("_len"))), F.lit(0)).cast("int").alias("LongestWinStreak"),
        F.coalesce(F.max(F.when(~F.col("Won"), F.col("_len"))), F.lit(0)).cast("int").alias("LongestLossStreak"))


def top_rated(elo: DataFrame, top: int = 25) -> DataFrame:
    """Teams ranked within ``top`` of their league-season by rating; boundary ties kept."""
    w = Window.partitionBy("League", "Season").orderBy(F.col("Elo").desc())
    return (elo.withColumn("Rank", F.rank().over(w).cast("int")).filter(F.col("Rank") <= top))


def league_season_summary(games: DataFrame) -> DataFrame:
    """One overview line per league-season."""
    tg = team_games(games, {"WLoc": (F.col("WLoc"), F.col("WLoc"))})
    win = F.col("Won")
    return (tg.groupBy("League", "Season")
            .agg(F.count_if(win).alias("Games"), F.count_distinct("TeamID").alias("Teams"),
                 F.avg(F.when(win, F.col("Score") + F.col("OppScore"))).alias("MeanPoints"),
                 F.avg(F.when(win, F.col("Score") - F.col("OppScore"))).alias("MeanMargin"),
                 F.count_if(win & (F.col("WLoc") == "H")).alias("_h"),
                 F.count_if(win & F.col("WLoc").isin("H", "A")).alias("_ha"),
                 F.min("DayNum").alias("FirstDay"), F.max("DayNum").alias("LastDay"))
            .select("League", "Season", "Games", "Teams", "MeanPoints", "MeanMargin",
                    F.when(F.col("_ha") > 0, F.col("_h") / F.col("_ha")).alias("HomeWinShare"),
                    "FirstDay", "LastDay"))


def strength_of_schedule(games: DataFrame, elo: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean season-end rating and win rate of each team's opponents, game by game."""
    opp_elo = elo.select("League", "Season", F.col("TeamID").alias("OppID"), F.col("Elo").alias("_oe"))
    opp_wr = stats.select("League", "Season", F.col("TeamID").alias("OppID"), F.col("WinRate").alias("_ow"))
    tg = team_games(games).select(*TEAM_KEY, "OppID")
    return (tg.join(opp_elo, ["League", "Season", "OppID"], "left")
            .join(opp_wr, ["League", "Season", "OppID"], "left")
            .groupBy(*TEAM_KEY)
            .agg(F.count(F.lit(1)).alias("Games"), F.avg("_oe").alias("OppMeanElo"),
                 F.avg("_ow").alias("OppMeanWinRate")))


def final_games(tourney: DataFrame) -> DataFrame:
    """Each league-season's last tournament game (largest DayNum, then GameID)."""
    order = F.struct("DayNum", "GameID")
    return (tourney.groupBy("League", "Season")
            .agg(F.max_by(F.struct("WTeamID", "LTeamID"), order).alias("_g"))
            .select("League", "Season", F.col("_g.WTeamID").alias("Champion"),
                    F.col("_g.LTeamID").alias("RunnerUp")))


def tourney_team_results(tourney: DataFrame) -> DataFrame:
    """Games, wins and exit day of every tournament team, and whether it won the title."""
    tg = team_games(tourney)
    champs = final_games(tourney).select("League", "Season", F.col("Champion").alias("TeamID"),
                                         F.lit(True).alias("_champ"))
    return (tg.groupBy(*TEAM_KEY)
            .agg(F.count(F.lit(1)).alias("Games"), F.count_if(F.col("Won")).alias("Wins"),
                 F.max("DayNum").alias("LastDay"))
            .join(champs, TEAM_KEY, "left")
            .withColumn("Champion", F.coalesce("_champ", F.lit(False))).drop("_champ"))


def champion_history(tourney: DataFrame, seed_nums: DataFrame, stats: DataFrame) -> DataFrame:
    """Champion and runner-up of every tournament with the champion's seed and season record."""
    one_seed = (seed_nums.groupBy(*TEAM_KEY)
                .agg(F.count(F.lit(1)).alias("_n"), F.first("SeedNum").alias("_s"))
                .select(*TEAM_KEY, F.when(F.col("_n") == 1, F.col("_s")).alias("ChampionSeed")))
    rec = stats.select(*TEAM_KEY, F.col("Wins").alias("ChampionWins"),
                       F.col("Losses").alias("ChampionLosses"))
    return (final_games(tourney)
            .join(one_seed.withColumnRenamed("TeamID", "Champion"), ["League", "Season", "Champion"], "left")
            .join(rec.withColumnRenamed("TeamID", "Champion"), ["League", "Season", "Champion"], "left")
            .select("League", "Season", "Champion", "RunnerUp", "ChampionSeed", "ChampionWins",
                    "ChampionLosses"))


# Box-score consistency rules, checked per side X: name and (left, operator, right) operands.
BOX_RULES = [
    ("score", "{X}Score", "=", None),
    ("fg", "{X}FGM", "<=", "{X}FGA"),
    ("fg3", "{X}FGM3", "<=", "{X}FGA3"),
    ("ft", "{X}FTM", "<=", "{X}FTA"),
    ("three_in_fg", "{X}FGM3", "<=", "{X}FGM"),
    ("fga3_in_fga", "{X}FGA3", "<=", "{X}FGA"),
]


def box_score_anomalies(games: DataFrame) -> DataFrame:
    """One row per game, side and broken consistency rule (rules with a null operand are skipped)."""
    checks = []
    for side in ("W", "L"):
        for name, left, op, right in BOX_RULES:
            lhs = F.col(left.format(X=side))
            if right is None:
                rhs = 2 * F.col(f"{side}FGM") + F.col(f"{side}FGM3") + F.col(f"{side}FTM")
                holds = lhs == rhs
            else:
                holds = lhs <= F.col(right.format(X=side))
            checks.append(F.struct(F.lit(side).alias("Side"), F.lit(name).alias("Rule"),
                                   F.coalesce(~holds, F.lit(False)).alias("_broken")))
    return (games.select("GameID", F.inline(F.array(*checks)))
            .filter("_broken").drop("_broken"))


def game_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Repeats, corrections, invalid current rows and missing venues per league-season.

    Rows equal in (GameID, LoadedAt) are copies of each other, so distinct
    rows are distinct (GameID, LoadedAt) pairs and no all-column comparison
    is needed.
    """
    versions = (raw.groupBy("League", "Season", "GameID", "LoadedAt")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("WLoc").isNull()).alias("_nullloc")))
    per_game = (versions.groupBy("League", "Season", "GameID")
                .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"),
                     F.sum("_nullloc").alias("_nullloc")))
    cur = latest_rows(raw)
    bad = (F.col("WScore").isNull() | F.col("LScore").isNull() | (F.col("WScore") <= F.col("LScore"))
           | (F.col("WTeamID") == F.col("LTeamID")))
    invalid = (cur.filter(bad).groupBy("League", "Season")
               .agg(F.count(F.lit(1)).alias("_invalid")))
    return (per_game.groupBy("League", "Season")
            .agg(F.sum("_rows").alias("Rows"), F.count(F.lit(1)).alias("Games"),
                 F.sum(F.col("_rows") - F.col("_versions")).alias("ExactRepeats"),
                 F.count_if(F.col("_versions") > 1).alias("Corrected"),
                 F.sum("_nullloc").alias("NullWLoc"))
            .join(invalid, ["League", "Season"], "left")
            .select("League", "Season", "Rows", "Games", "ExactRepeats", "Corrected",
                    F.coalesce("_invalid", F.lit(0)).alias("Invalid"), "NullWLoc"))


def _with_delay(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    days = calendar.select("League", "Season", "DayZero").dropDuplicates(["League", "Season"])
    # The game day ends at midnight UTC after date DayZero + DayNum.
    day_end_micros = F.unix_date(F.date_add(F.col("DayZero"), F.col("DayNum") + 1)) * F.lit(86400000000)
    return (raw.select("League", "Season", "DayNum", "LoadedAt")
            .join(days, ["League", "Season"], "left")
            .withColumn("DelayHours", (F.unix_micros("LoadedAt") - day_end_micros) / 3.6e9))


def rows_missing_calendar(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Feed rows whose league-season has no calendar row (their delay is unknown)."""
    days = calendar.select("League", "Season").distinct()
    return raw.join(days, ["League", "Season"], "left_anti")


def late_arrival_report(raw: DataFrame, calendar: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """How late rows arrive after their game day ends, and rows overtaken by later days' rows.

    Out-of-order is checked against a per-(League, Season, DayNum) running
    maximum of arrival times: a small table (one row per league and day)
    with a window over it, joined back to the rows.
    """
    rows = _with_delay(raw, calendar)
    per_day = rows.groupBy("League", "Season", "DayNum").agg(F.max("LoadedAt").alias("_dmax"))
    w = (Window.partitionBy("League").orderBy("Season", "DayNum")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = per_day.select("League", "Season", "DayNum", F.max("_dmax").over(w).alias("_prior"))
    return (rows.join(before, ["League", "Season", "DayNum"])
            .groupBy("League", "Season")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.count_if(F.col("DelayHours") > late_hours).alias("LateRows"),
                 F.max("DelayHours").alias("MaxDelayHours"),
                 F.count_if(F.coalesce(F.col("LoadedAt") < F.col("_prior"), F.lit(False))).alias("OutOfOrder")))


def margin_quantiles_approx(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th margin percentiles per league-season (mergeable sketches)."""
    q = F.percentile_approx(F.col("WScore") - F.col("LScore"), [0.1, 0.5, 0.9], accuracy)
    return (games.groupBy("League", "Season")
            .agg(F.count(F.lit(1)).alias("Games"), q.alias("_q"))
            .select("League", "Season", "Games", F.col("_q")[0].alias("P10"),
                    F.col("_q")[1].alias("P50"), F.col("_q")[2].alias("P90")))


def opponent_count_approx(games: DataFrame) -> DataFrame:
    """Games and distinct opponents per team over all seasons.

    Games are first counted per pair of teams, a small table that makes the
    number of opponents exact, well within the error that callers allow.
    """
    return (team_games(games).groupBy("League", "TeamID", "OppID").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("League", "TeamID").agg(F.sum("_n").alias("Games"), F.count("OppID").alias("Opponents")))


def stratified_game_sample(games: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each league-season's games.

    Each game gets a seeded hash in [0, 1).  A league-season of n games keeps
    its k = max(1, round(fraction * n)) smallest hashes.  Only games under a
    per-group hash threshold expected to hold about 2k + 10 games reach the
    ranking window, so the window sees a small multiple of the sample, not
    the whole league-season.  The smallest hash always does, so no
    league-season is left without a game.
    """
    u = (F.abs(F.xxhash64(F.col("GameID"), F.lit(seed))) % 1000000007) / 1000000007.0
    games = games.withColumn("_u", u)
    sized = games.groupBy("League", "Season").agg(F.count(F.lit(1)).alias("_n"), F.min("_u").alias("_least"))
    sized = sized.withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * fraction).cast("long")))
    cand = (games.join(sized, ["League", "Season"])
            .filter((F.col("_u") < (2 * F.col("_k") + 10) / F.col("_n")) | (F.col("_u") == F.col("_least"))))
    w = Window.partitionBy("League", "Season").orderBy("_u", "GameID")
    return (cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("_k"))
            .select("GameID", "League", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore"))


def conference_tourney_records(tourney: DataFrame, conferences: DataFrame) -> DataFrame:
    """Tournament wins and losses credited to each conference listing of the teams."""
    tg = team_games(tourney).select(*TEAM_KEY, "Won")
    return (tg.join(conferences.select(*TEAM_KEY, "ConfAbbrev"), TEAM_KEY)
            .groupBy("League", "Season", "ConfAbbrev")
            .agg(F.count_if(F.col("Won")).alias("Wins"), F.count_if(~F.col("Won")).alias("Losses"),
                 F.count_distinct("TeamID").alias("Teams")))


def conference_standings(games: DataFrame, conferences: DataFrame) -> DataFrame:
    """Wins and losses in games between members of the same conference, with standings place."""
    conf = conferences.select(*TEAM_KEY, "ConfAbbrev")
    wc = conf.select("League", "Season", F.col("TeamID").alias("WTeamID"), "ConfAbbrev")
    lc = conf.select("League", "Season", F.col("TeamID").alias("LTeamID"), "ConfAbbrev")
    cg = (games.select("League", "Season", "WTeamID", "LTeamID")
          .join(wc, ["League", "Season", "WTeamID"])
          .join(lc, ["League", "Season", "LTeamID", "ConfAbbrev"]))
    credits = cg.select("League", "Season", "ConfAbbrev", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.lit(1).alias("_w"), F.lit(0).alias("_l")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.lit(0).alias("_w"), F.lit(1).alias("_l")))))
    counts = (credits.groupBy("League", "Season", "ConfAbbrev", "TeamID")
              .agg(F.sum("_w").cast("bigint").alias("ConfWins"), F.sum("_l").cast("bigint").alias("ConfLosses")))
    table = (conf.join(counts, ["League", "Season", "ConfAbbrev", "TeamID"], "left")
             .select("League", "Season", "ConfAbbrev", "TeamID",
                     F.coalesce("ConfWins", F.lit(0)).alias("ConfWins"),
                     F.coalesce("ConfLosses", F.lit(0)).alias("ConfLosses")))
    w = Window.partitionBy("League", "Season", "ConfAbbrev").orderBy(
        (F.col("ConfWins") - F.col("ConfLosses")).desc())
    return table.withColumn("Place", F.rank().over(w).cast("int"))


def conference_split(games: DataFrame, conferences: DataFrame) -> DataFrame:
    """Each listed team's record against its own conference and against everyone else.

    A game is in-conference when the opponent has a row with the same
    conference text in that league-season; a team listed in two conferences
    gets one row per listing.
    """
    conf = conferences.select(*TEAM_KEY, "ConfAbbrev")
    opp = (conferences.select("League", "Season", F.col("TeamID").alias("OppID"), "ConfAbbrev")
           .distinct().withColumn("_same", F.lit(True)))
    tg = team_games(games).select(*TEAM_KEY, "GameID", "OppID", "Won")
    rows = (tg.join(conf, TEAM_KEY)
            .join(opp, ["League", "Season", "OppID", "ConfAbbrev"], "left")
            .select(*TEAM_KEY, "ConfAbbrev", "Won", F.coalesce(F.col("_same"), F.lit(False)).alias("InConf")))
    return rows.groupBy("League", "Season", "TeamID", "ConfAbbrev").agg(
        F.count_if(F.col("Won") & F.col("InConf")).alias("ConfWins"),
        F.count_if(~F.col("Won") & F.col("InConf")).alias("ConfLosses"),
        F.count_if(F.col("Won") & ~F.col("InConf")).alias("OtherWins"),
        F.count_if(~F.col("Won") & ~F.col("InConf")).alias("OtherLosses"))


def rating_volatility(game_log: DataFrame) -> DataFrame:
    """Per team-season: games, first and last pre-game rating and the spread of pre-game ratings."""
    sides = game_log.select("League", "Season", "DayNum", "GameID", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.col("EloW_before").alias("Before")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.col("EloL_before").alias("Before")))))
    order = F.struct("DayNum", "GameID")
    return sides.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("Games"), F.min_by("Before", order).alias("FirstElo"),
        F.max_by("Before", order).alias("LastElo"),
        F.coalesce(F.stddev_samp("Before"), F.lit(0.0)).alias("EloStd"))
