"""Prediction files: summaries, fingerprints, comparison, audits and scoring.

A prediction file is the set of ``submission_rows`` rows of one
``SubmissionID``: ``RowSeq`` (line number), ``ID`` and ``Pred``.  IDs are
matched as exact text.  When an ID repeats in a file, its row with the
largest ``RowSeq`` is the file's answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import bound, is_usable_pred
from courtside.session import fresh_folder
from courtside.sources.tables import number_tagged


def _present(c: str = "Pred") -> Column:
    """Pred is present and not NaN (out-of-range values still count as present)."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def latest_per_id(sub: DataFrame, usable_only: bool = False) -> DataFrame:
    """Each file's answer per ID: the row with the largest RowSeq.

    With ``usable_only`` rows whose Pred is null or NaN are ignored first.
    """
    rows = sub.filter(_present()) if usable_only else sub
    w = Window.partitionBy("SubmissionID", "ID").orderBy(F.col("RowSeq").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def prediction_summary(sub: DataFrame) -> DataFrame:
    """Row count, mean and sample standard deviation of each file's present predictions."""
    p = F.when(_present(), F.col("Pred"))
    return sub.groupBy("SubmissionID").agg(
        F.count(F.lit(1)).alias("Rows"), F.avg(p).alias("MeanPred"), F.stddev_samp(p).alias("StdPred"))


def row_digest(id_col: str = "ID", pred_col: str = "Pred") -> Column:
    """Per-row fingerprint term: first 15 hex digits of md5(ID '|' round(Pred * 1e9)) as a number.

    The prediction is written as an integer (halves away from zero), or as
    empty text when it is null or NaN.
    """
    x = F.col(pred_col) * 1e9
    scaled = F.signum(x) * F.floor(F.abs(x) + 0.5)
    text = F.when(_present(pred_col), scaled.cast("decimal(38,0)").cast("string")).otherwise(F.lit(""))
    digest = F.md5(F.concat(F.col(id_col), F.lit("|"), text))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")


def prediction_fingerprint(sub: DataFrame) -> DataFrame:
    """Order-independent content fingerprint per file: a sum of per-row digests."""
    return sub.groupBy("SubmissionID").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.sum(row_digest()).cast("string").alias("Fingerprint"))


def submission_blend(sub: DataFrame, first: str, second: str,
                     weights=(0.65, 0.35), bounds=(0.025, 0.975)) -> DataFrame:
    """Blend two files' latest present predictions per ID, bounded."""
    kept = latest_per_id(sub.filter(F.col("SubmissionID").isin(first, second)), usable_only=True)
    a = kept.filter(F.col("SubmissionID") == first).select("ID", F.col("Pred").alias("_a"))
    b = kept.filter(F.col("SubmissionID") == second).select("ID", F.col("Pred").alias("_b"))
    return a.join(b, "ID").select(
        "ID", bound(weights[0] * F.col("_a") + weights[1] * F.col("_b"), *bounds).alias("Pred"))


def submission_pairwise_diff(sub: DataFrame) -> DataFrame:
    """Distance between every pair of files over the IDs both answer with a present value.

    The pairs are formed per ID (each ID's answers in different files), so
    the work per ID is bounded by the number of files squared.
    """
    kept = latest_per_id(sub).select("SubmissionID", "ID", "Pred")
    kept_counts = kept.groupBy("SubmissionID").agg(F.count(F.lit(1)).alias("_kept"))
    a = kept.filter(_present()).select(F.col("SubmissionID").alias("SubmissionA"), "ID",
                                       F.col("Pred").alias("_pa"))
    b = kept.filter(_present()).select(F.col("SubmissionID").alias("SubmissionB"), "ID",
                                       F.col("Pred").alias("_pb"))
    diffs = (a.join(b, "ID").filter(F.col("SubmissionA") < F.col("SubmissionB"))
             .groupBy("SubmissionA", "SubmissionB")
             .agg(F.count(F.lit(1)).alias("Shared"),
                  F.max(F.abs(F.col("_pa") - F.col("_pb"))).alias("MaxAbsDiff"),
                  F.avg(F.abs(F.col("_pa") - F.col("_pb"))).alias("MeanAbsDiff")))
    files = kept_counts.select(F.col("SubmissionID").alias("SubmissionA"), F.col("_kept").alias("_ka"))
    files_b = kept_counts.select(F.col("SubmissionID").alias("SubmissionB"), F.col("_kept").alias("_kb"))
    pairs = files.join(files_b, F.col("SubmissionA") < F.col("SubmissionB"))
    return (pairs.join(diffs, ["SubmissionA", "SubmissionB"], "left")
            .select("SubmissionA", "SubmissionB",
                    F.coalesce("Shared", F.lit(0)).alias("Shared"), "MaxAbsDiff", "MeanAbsDiff",
                    ((F.coalesce("Shared", F.lit(0)) == F.col("_ka")) & (F.col("_ka") == F.col("_kb"))
                     & (F.coalesce(F.col("MaxAbsDiff"), F.lit(0.0)) == 0)).alias("Identical")))


def submission_id_audit(sub: DataFrame, requests: DataFrame) -> DataFrame:
    """Missing, extra and repeated IDs and unusable predictions of each file.

    ``requests`` must carry ``RowSeq`` (its row order).  ``OutOfOrder`` is
    true when the requested IDs a file answers do not appear, by their first
    line, in request order.
    """
    req = requests.select("ID", F.col("RowSeq").alias("_reqpos"))
    per_id = (sub.groupBy("SubmissionID", "ID")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("RowSeq").alias("_first"))
              .join(req, "ID", "left"))
    # A file keeps request order iff ranking its requested IDs by first line and
    # by request position gives the same rank to every ID.  Both rankings are
    # global range-partitioned numberings in which a file's rows are contiguous
    # and start at the same offset, so no file is ever gathered into one task.
    present = per_id.filter(F.col("_reqpos").isNotNull()).select("SubmissionID", "ID", "_first", "_reqpos")
    by_line = dense_positions(present, "SubmissionID", "_first", "ID", name="_r1").select("SubmissionID", "ID", "_r1")
    by_request = dense_positions(present, "SubmissionID", "_reqpos", "ID", name="_r2").select("SubmissionID", "ID", "_r2")
    ordered = (by_line.join(by_request, ["SubmissionID", "ID"])
               .groupBy("SubmissionID")
               .agg(F.count(F.lit(1)).alias("_present"),
                    F.max(F.col("_r1") != F.col("_r2")).alias("OutOfOrder")))
    id_stats = per_id.groupBy("SubmissionID").agg(
        F.count(F.lit(1)).alias("DistinctIDs"),
        F.count_if(F.col("_reqpos").isNull()).alias("ExtraIDs"),
        F.count_if(F.col("_n") > 1).alias("RepeatedIDs"))
    row_stats = sub.groupBy("SubmissionID").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if(~is_usable_pred("Pred")).alias("BadPreds"))
    n_req = requests.count()
    return (row_stats.join(id_stats, "SubmissionID").join(ordered, "SubmissionID", "left")
            .select("SubmissionID", "Rows", "DistinctIDs",
                    (F.lit(n_req) - F.coalesce("_present", F.lit(0))).alias("MissingIDs"),
                    "ExtraIDs", "RepeatedIDs", "BadPreds",
                    F.coalesce("OutOfOrder", F.lit(False)).alias("OutOfOrder")))


def quarantine_rows(sub: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows with an ID that is not a requested matchup or an unusable prediction, with a reason."""
    req = requests.select("ID", F.lit(True).alias("_req"))
    return (sub.join(req, "ID", "left")
            .withColumn("Reason", F.when(F.col("_req").isNull(), F.lit("unknown or malformed ID"))
                        .when(~is_usable_pred("Pred"), F.lit("unusable prediction")))
            .filter(F.col("Reason").isNotNull()).drop("_req"))


def tournament_truth(tourney: DataFrame, season: int) -> DataFrame:
    """Actual results of ``season``'s tournament as request IDs with the lower team's outcome."""
    lo = F.least("WTeamID", "LTeamID")
    hi = F.greatest("WTeamID", "LTeamID")
    return tourney.filter(F.col("Season") == season).select(
        F.concat_ws("_", F.lit(str(season)), lo.cast("string"), hi.cast("string")).alias("ID"),
        F.when(F.col("WTeamID") == lo, 1.0).otherwise(0.0).alias("Outcome"))


def submission_brier_score(sub: DataFrame, tourney: DataFrame, season: int = 2026) -> DataFrame:
    """Mean squared error of each file against the season's tournament results.

    Unanswered games and unusable values count as 0.5, whose squared error
    is always 0.25, so only answered games need a join: no file-by-game grid.
    """
    truth = tournament_truth(tourney, season)
    answers = latest_per_id(sub).filter(is_usable_pred("Pred")).select("SubmissionID", "ID", "Pred")
    scored = (answers.join(truth, "ID")
              .groupBy("SubmissionID")
              .agg(F.count(F.lit(1)).alias("_used"),
                   F.sum((F.col("Pred") - F.col("Outcome")) ** 2).alias("_sq")))
    files = sub.select("SubmissionID").distinct()
    n_games = truth.count()
    return (files.join(scored, "SubmissionID", "left").withColumn("Games", F.lit(n_games).cast("bigint"))
            .select("SubmissionID", "Games",
                    (F.col("Games") - F.coalesce("_used", F.lit(0))).alias("Defaulted"),
                    F.when(F.col("Games") > 0,
                           (F.coalesce("_sq", F.lit(0.0))
                            + 0.25 * (F.col("Games") - F.coalesce("_used", F.lit(0)))) / F.col("Games"))
                    .alias("Brier")))


def submission_leaderboard(brier: DataFrame) -> DataFrame:
    """Files ranked by Brier score, best first; equal scores share a rank.

    One row per file, so the global ordering window holds only file rows.
    """
    return brier.select("SubmissionID", "Brier",
                        F.rank().over(Window.orderBy("Brier")).cast("int").alias("Rank"))


def prediction_calibration_bins(sub: DataFrame, tourney: DataFrame, season: int = 2026) -> DataFrame:
    """Per file and probability tenth: games, mean prediction and actual win rate."""
    truth = tournament_truth(tourney, season)
    answers = latest_per_id(sub).filter(is_usable_pred("Pred")).select("SubmissionID", "ID", "Pred")
    b = F.least(F.floor(F.col("Pred") * 10).cast("int"), F.lit(9))
    return (answers.join(truth, "ID").groupBy("SubmissionID", b.alias("Bin"))
            .agg(F.count(F.lit(1)).alias("Games"), F.avg("Pred").alias("MeanPred"),
                 F.avg("Outcome").alias("WinRate")))


def dense_positions(rows: DataFrame, *order_cols: str, name: str = "Position") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without moving them into one task.

    Range partitioning sorts across tasks; per-partition counts give each
    partition's offset.  Range bounds are sampled anew whenever a plan runs, so
    the partitioned rows are stored once and then counted and numbered.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumns({"_split": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}))
    path = fresh_folder(spark, "positions")
    ranged.write.parquet(path)
    return number_tagged(spark.read.parquet(path), ["_split"], name).drop("_split")


class SubmissionMismatch(ValueError):
    """Two prediction files differ in shape or in their IDs by position."""


def verify_submissions(generated: DataFrame, reference: DataFrame) -> DataFrame:
    """Compare two files (rows with ``RowSeq``, ``ID``, ``Pred``) position by position.

    Raises :class:`SubmissionMismatch` on different columns, row counts or
    any ID that differs at the same position; otherwise returns one report
    row with value differences and both fingerprints.
    """
    if list(generated.columns) != list(reference.columns):
        raise SubmissionMismatch(f"column mismatch: {generated.columns} vs {reference.columns}")
    g = dense_positions(generated.select("RowSeq", "ID", "Pred"), "RowSeq")
    r = dense_positions(reference.select("RowSeq", "ID", "Pred"), "RowSeq")
    joined = (g.select("Position", F.col("ID").alias("_gid"), F.col("Pred").alias("_gp"))
              .join(r.select("Position", F.col("ID").alias("_rid"), F.col("Pred").alias("_rp")),
                    "Position", "full"))
    both = _present("_gp") & _present("_rp")
    diff = F.abs(F.col("_gp") - F.col("_rp"))
    report = joined.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("_gid").isNull() | F.col("_rid").isNull()).alias("_unpaired"),
        F.count_if(~F.coalesce(F.col("_gid") == F.col("_rid"), F.lit(False))).alias("_idmismatch"),
        F.max(F.when(both, diff)).alias("MaxAbsDiff"),
        F.avg(F.when(both, diff)).alias("MeanAbsDiff"),
        F.count_if(~both).alias("MissingPreds"),
        F.bool_and(F.coalesce(both & (F.col("_gp") == F.col("_rp")), F.lit(False))).alias("ExactMatch"),
        F.sum(F.when(F.col("_gid").isNotNull(), row_digest("_gid", "_gp"))).cast("string").alias("FingerprintG"),
        F.sum(F.when(F.col("_rid").isNotNull(), row_digest("_rid", "_rp"))).cast("string").alias("FingerprintR"),
    ).first()
    if report["_unpaired"]:
        raise SubmissionMismatch("row count mismatch")
    if report["_idmismatch"]:
        raise SubmissionMismatch("ID mismatch by position")
    spark = generated.sparkSession
    values = {k: report[k] for k in ("Rows", "MaxAbsDiff", "MeanAbsDiff", "MissingPreds",
                                     "ExactMatch", "FingerprintG", "FingerprintR")}
    return spark.createDataFrame(
        [tuple(values.values())],
        "Rows bigint, MaxAbsDiff double, MeanAbsDiff double, MissingPreds bigint, "
        "ExactMatch boolean, FingerprintG string, FingerprintR string")


def file_report(headers: DataFrame, rows: DataFrame, reference: str) -> DataFrame:
    """How each file compares with the reference: column names, then row count, then IDs by position, then values.

    ``headers`` has ``File``, ``Header`` and ``Rows`` of every file; ``rows`` has ``File``,
    ``Position``, ``ID`` and ``Pred`` of those with the reference's header.
    """
    own = headers.filter(F.col("File") == reference).first()
    length = rows.filter(F.col("File") == reference).count()
    theirs = rows.filter(F.col("File") == reference).select("Position", F.col("ID").alias("_id"), F.col("Pred").alias("_pred"))
    others = rows.filter(F.col("File") != reference).join(theirs, "Position", "left")
    both = _present("Pred") & _present("_pred")
    apart = F.when(both, F.abs(F.col("Pred") - F.col("_pred")))
    found = others.groupBy("File").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("ID").eqNullSafe(F.col("_id"))).alias("_moved"),
        F.max(apart).alias("_max"), F.avg(apart).alias("_mean"),
        F.bool_and(F.coalesce(both & (F.col("Pred") == F.col("_pred")), F.lit(False))).alias("_exact"))
    report = headers.filter(F.col("File") != reference).join(found, "File", "left")
    n = F.coalesce("_n", F.lit(0).cast("long"))
    status = (F.when(~F.col("Header").eqNullSafe(F.lit(own.Header)), "columns").when(n != length, "rows")
              .when(F.coalesce("_moved", F.lit(0)) > 0, "ids").otherwise("ok"))
    ok = lambda c: F.when(F.col("Status") == "ok", c)
    return report.withColumn("Status", status).select(
        F.col("File").alias("SubmissionID"), F.when(F.col("Status") == "columns", F.col("Rows")).otherwise(n).alias("Rows"), "Status",
        ok(F.col("_max")).alias("MaxAbsDiff"), ok(F.col("_mean")).alias("MeanAbsDiff"),
        ok(F.coalesce("_exact", F.lit(True))).alias("ExactMatch"))
