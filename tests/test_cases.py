"""Hand-sized cases with values worked out from the formulas."""

import datetime as dt
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.functions import bound, clip_lower, seed_line
from courtside.operators import context, efficiency, predictions, rankings, ratings, team_stats
from courtside.sources.tables import GAME_COLUMNS, schema_of

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def games_df(spark, rows):
    """Game rows from (GameID, Season, DayNum, W, WScore, L, LScore, WLoc); box counts filled in."""
    full = []
    for gid, season, day, w, ws, l_, ls, loc in rows:
        rec = dict.fromkeys(GAME_COLUMNS)
        rec.update(GameID=gid, League="M", Season=season, DayNum=day, WTeamID=w, WScore=ws,
                   LTeamID=l_, LScore=ls, WLoc=loc, NumOT=0, LoadedAt=T0)
        for side in "WL":
            rec.update({f"{side}{c}": v for c, v in dict(FGM=20, FGA=50, FGM3=5, FGA3=15, FTM=10, FTA=15,
                                                         OR=10, DR=20, Ast=10, TO=12, Stl=5, Blk=3,
                                                         PF=15).items()})
        full.append(tuple(rec[c] for c in GAME_COLUMNS))
    return spark.createDataFrame(full, schema_of("game_results"))


RATING_GAMES = [
    (1, 2024, 10, 1101, 80, 1102, 70, "H"),
    (2, 2024, 101, 1102, 65, 1103, 60, "A"),
    (3, 2024, 101, 1101, 71, 1102, 70, "N"),
    (4, 2026, 100, 1104, 90, 1101, 60, "N"),
]


def test_ratings_hand_case(spark):
    elo = {(r.Season, r.TeamID): r.Elo for r in ratings.elo_ratings(games_df(spark, RATING_GAMES)).collect()}
    expected = {(2024, 1101): 1512.040847, (2024, 1102): 1499.631206, (2024, 1103): 1488.327947,
                (2026, 1101): 1491.414514, (2026, 1102): 1499.723405, (2026, 1103): 1491.245960,
                (2026, 1104): 1517.616121}
    assert set(elo) == set(expected)
    for k, v in expected.items():
        assert elo[k] == pytest.approx(v, abs=1e-6)


def test_game_log_moves(spark):
    log = {r.GameID: r for r in ratings.elo_game_log(games_df(spark, RATING_GAMES)).collect()}
    moved = {1: 8.630864, 2: 11.672053, 3: 3.409983, 4: 17.616121}
    for gid, v in moved.items():
        assert log[gid].Moved == pytest.approx(v, abs=1e-6)
    # Idle seasons regress once: 1101 enters 2026 at 1500 + 0.75 * (1512.040847 - 1500).
    assert log[4].EloL_before == pytest.approx(1500 + 0.75 * 12.040847, abs=1e-6)


def test_resumed_fold_equals_single_fold(spark, scratch):
    g = games_df(spark, RATING_GAMES)
    path = f"{scratch}/state"
    ratings.elo_ratings_resumable(g, path, stop_after_season=2024)
    resumed = sorted(tuple(r) for r in ratings.elo_ratings_resumable(g, path).collect())
    full = sorted(tuple(r) for r in ratings.elo_ratings(g).collect())
    assert [r[:3] for r in resumed] == [r[:3] for r in full]
    for a, b in zip(resumed, full):
        assert a[3] == pytest.approx(b[3], abs=1e-9)


def test_a_run_reads_its_state_once_and_keeps_idle_leagues(spark, scratch, monkeypatch):
    g = games_df(spark, RATING_GAMES)
    later = g.withColumns({"League": F.lit("X"), "Season": F.col("Season") + 1, "GameID": F.col("GameID") + 100})
    reads, read = [], ratings._read_state
    monkeypatch.setattr(ratings, "_read_state", lambda *a: reads.append(a) or read(*a))
    saved = sorted(tuple(r) for r in ratings.elo_ratings_resumable(g.unionByName(later), f"{scratch}/idle").collect())
    assert len(reads) == 2  # before the first season and after the last
    full = sorted(tuple(r) for r in ratings.elo_ratings(g.unionByName(later)).collect())
    assert [r[:3] for r in saved] == [r[:3] for r in full]
    assert [r[3] for r in saved] == pytest.approx([r[3] for r in full], abs=1e-9)


def test_side_means_and_missing_sides(spark):
    stats = {r.TeamID: r for r in team_stats.team_season_stats(games_df(spark, RATING_GAMES[:3])).collect()}
    t = stats[1102]
    assert (t.Wins, t.Losses, t.AvgScore, t.AvgDiff, t.AvgScoreAllowed) == (1, 2, 65, 5, 70)
    assert stats[1101].AvgScore == 75.5 and stats[1101].AvgScoreAllowed == 0
    assert stats[1103].AvgScore == 0 and stats[1103].NetRating == 0


def test_efficiency_case(spark):
    df = games_df(spark, [(1, 2024, 1, 1, 80, 2, 70, "N")]).withColumns(
        {"WFGA": F.lit(60), "WOR": F.lit(10), "WTO": F.lit(12), "WFTA": F.lit(25)})
    r = efficiency.game_efficiency(df).first()
    assert r.W_Poss == pytest.approx(73)
    assert r.W_OE == pytest.approx(109.589041, abs=1e-6)
    assert r.W_TS == pytest.approx(0.563380, abs=1e-6)


def test_empty_box_score(spark):
    df = games_df(spark, [(1, 2024, 1, 1, 2, 2, 0, "N")])
    zero = {f"{s}{c}": F.lit(0) for s in "WL" for c in ("FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "TO")}
    r = efficiency.game_efficiency(df.withColumns(zero)).first()
    assert (r.W_OE, r.W_TS, r.W_RebRate, r.L_RebRate) == (200, 2, 0, 1)


def test_null_count_stays_null(spark):
    df = games_df(spark, [(1, 2024, 1, 1, 80, 2, 70, "N")]).withColumn("WOR", F.lit(None).cast("int"))
    r = efficiency.game_efficiency(df).first()
    assert r.W_Poss is None and r.W_OE is None and r.W_RebRate is None and r.W_TS is not None


def test_late_form(spark):
    late = {(r.Season, r.TeamID): r.LateWinRate for r in context.late_form(games_df(spark, RATING_GAMES)).collect()}
    assert late == {(2024, 1101): 1.0, (2024, 1102): 0.5, (2024, 1103): 0.0}


def test_seed_lines(spark):
    # Made-up seed strings, including malformed ones.
    df = spark.createDataFrame([("W01",), ("X16a",), ("none",), (" W07 ",), ("y12",), ("",), (None,)], "Seed string")
    got = [r[0] for r in df.select(seed_line("Seed")).collect()]
    assert got == [1.0, 16.0, None, 7.0, 12.0, None, None]


def test_ranking_consensus_window(spark):
    rows = [("M", 2024, 133, "AAA", 1, 10), ("M", 2024, 103, "AAA", 1, 20), ("M", 2024, 102, "AAA", 1, 99),
            ("M", 2024, 120, "BBB", 2, 7)]
    df = spark.createDataFrame(rows, schema_of("rank_ordinals"))
    got = {r.TeamID: r for r in rankings.ranking_consensus(df).collect()}
    assert (got[1].OrdinalRank_mean, got[1].OrdinalRank_min) == (15, 10)
    assert got[1].OrdinalRank_std == pytest.approx(7.071068, abs=1e-6)
    assert (got[2].OrdinalRank_mean, got[2].OrdinalRank_min, got[2].OrdinalRank_std) == (7, 7, 0)


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (0.5,), (3.0,)], "x double")
    assert [r[0] for r in df.select(clip_lower("x", 1.0)).collect()] == [None, 1.0, 3.0]
    assert [r[0] for r in df.select(bound("x", 0.0, 2.0)).collect()] == [None, 0.5, 2.0]


def _files(spark, rows):
    return spark.createDataFrame(rows, schema_of("submission_rows"))


def test_verification_reports_differences(spark):
    # Made-up prediction files.
    g = _files(spark, [("g", 1, "2026_1_2", 0.5), ("g", 2, "2026_1_3", 0.7)]).drop("SubmissionID")
    r = _files(spark, [("r", 1, "2026_1_2", 0.5), ("r", 2, "2026_1_3", 0.6)]).drop("SubmissionID")
    rep = predictions.verify_submissions(g, r).first()
    assert rep.MaxAbsDiff == pytest.approx(0.1) and rep.MeanAbsDiff == pytest.approx(0.05)
    assert rep.ExactMatch is False and rep.Rows == 2


@pytest.mark.parametrize("other", [
    [("r", 1, "2026_1_2", 0.5)],
    [("r", 1, "2026_1_3", 0.7), ("r", 2, "2026_1_2", 0.5)],
])
def test_verification_raises_on_shape_or_ids(spark, other):
    g = _files(spark, [("g", 1, "2026_1_2", 0.5), ("g", 2, "2026_1_3", 0.7)]).drop("SubmissionID")
    with pytest.raises(predictions.SubmissionMismatch):
        predictions.verify_submissions(g, _files(spark, other).drop("SubmissionID"))


def test_verification_checks_columns(spark):
    g = _files(spark, [("g", 1, "2026_1_2", 0.5)]).drop("SubmissionID")
    with pytest.raises(predictions.SubmissionMismatch):
        predictions.verify_submissions(g, g.select("RowSeq", "Pred", "ID"))


def test_fingerprint_ignores_order_and_partitioning(spark):
    rows = [("a", i, f"2026_{i}_{i + 1}", i / 100 if i % 7 else None) for i in range(1, 60)]
    df = _files(spark, rows)
    one = predictions.prediction_fingerprint(df.coalesce(1)).first()
    many = predictions.prediction_fingerprint(df.repartition(7).orderBy(F.rand(3))).first()
    assert one == many and one.Rows == 59


def test_duplicate_keys_rejected_on_request(spark, odd):
    from courtside.plans import features as jobs
    with pytest.raises(ValueError, match="duplicate seed or conference keys"):
        jobs.team_feature_build(spark, odd, reject_duplicate_keys=True)


def test_missing_input_column_fails_by_name(spark, scratch):
    from courtside.sources.tables import read_table
    spark.createDataFrame([(1, "M")], "GameID long, League string").write.parquet(f"{scratch}/game_results.parquet")
    with pytest.raises(ValueError, match="missing columns"):
        read_table(spark, scratch, "game_results")


def test_quarantine_rows_have_reasons(spark, odd):
    from courtside.plans.inputs import Inputs
    inp = Inputs(spark, odd)
    q = predictions.quarantine_rows(inp.submissions, inp.requests).toPandas()
    assert len(q) > 0 and q.Reason.notna().all()
    assert set(q.Reason) <= {"unknown or malformed ID", "unusable prediction"}


def test_ranking_consensus_leaves_the_rankings_where_they_are(spark):
    rows = spark.range(1000).selectExpr("if(id < 500, 'M', 'W') AS League", "int(2020 + id % 2) AS Season", "int(id % 50) AS RankingDayNum", "'AAA' AS SystemName",
                                        "id % 20 AS TeamID", "int(id % 20 + 1) AS OrdinalRank")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both sides were large
    try:
        plan = rankings.ranking_consensus(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rating_columns_keep_their_values_and_nulls():
    columns = [pa.array([1, 2**53 + 1]), pa.array([None, 2**53 + 1]), pa.nulls(2, pa.float64()), pa.array(["M", "W"]), pa.array([0.5, None])]
    assert [ratings._listed(c) for c in columns] == [c.to_pylist() for c in columns]
    assert all(type(v) is type(w) for c in columns for v, w in zip(ratings._listed(c), c.to_pylist()))
