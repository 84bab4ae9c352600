"""DuckDB SQL stating what the prediction-file jobs return, used to test them."""

LATEST_CTE = """
latest AS (SELECT * FROM submission_rows
           QUALIFY row_number() OVER (PARTITION BY SubmissionID, ID ORDER BY RowSeq DESC) = 1)
"""

TRUTH_CTE = """
truth AS (SELECT '2026_' || least(WTeamID, LTeamID) || '_' || greatest(WTeamID, LTeamID) AS ID,
                 CASE WHEN WTeamID < LTeamID THEN 1e0 ELSE 0e0 END AS Outcome
          FROM tourney_results WHERE Season = 2026)
"""


def _digest(id_col: str, pred_col: str) -> str:
    value = (f"CASE WHEN {pred_col} IS NULL OR isnan({pred_col}) THEN '' ELSE "
             f"(sign({pred_col} * 1e9) * floor(abs({pred_col} * 1e9) + 0.5))::DECIMAL(38,0)::VARCHAR END")
    return f"('0x' || substr(md5({id_col} || '|' || {value}), 1, 15))::UBIGINT::HUGEINT"


PREDICTION_SUMMARY = """
SELECT SubmissionID, count(*) AS Rows,
       avg(Pred) FILTER (WHERE Pred IS NOT NULL AND NOT isnan(Pred)) AS MeanPred,
       stddev_samp(Pred) FILTER (WHERE Pred IS NOT NULL AND NOT isnan(Pred)) AS StdPred
FROM submission_rows GROUP BY ALL
"""

PREDICTION_FINGERPRINT = f"""
SELECT SubmissionID, count(*) AS Rows, sum({_digest('ID', 'Pred')})::VARCHAR AS Fingerprint
FROM submission_rows GROUP BY ALL
"""

SUBMISSION_BLEND = """
WITH v AS (SELECT * FROM submission_rows WHERE Pred IS NOT NULL AND NOT isnan(Pred)
           QUALIFY row_number() OVER (PARTITION BY SubmissionID, ID ORDER BY RowSeq DESC) = 1),
b AS (SELECT a.ID, 0.65e0 * a.Pred + 0.35e0 * b.Pred AS p FROM v a JOIN v b ON a.ID = b.ID
      WHERE a.SubmissionID = 'sub_00_00' AND b.SubmissionID = 'sub_00_03')
SELECT ID, CASE WHEN p < 0.025e0 THEN 0.025e0 WHEN p > 0.975e0 THEN 0.975e0 ELSE p END AS Pred FROM b
"""

SUBMISSION_PAIRWISE_DIFF = f"""
WITH {LATEST_CTE},
kept AS (SELECT SubmissionID, count(*) AS n FROM latest GROUP BY ALL),
ok AS (SELECT * FROM latest WHERE Pred IS NOT NULL AND NOT isnan(Pred)),
d AS (SELECT a.SubmissionID AS A, b.SubmissionID AS B, count(*) AS Shared,
             max(abs(a.Pred - b.Pred)) AS MaxAbsDiff, avg(abs(a.Pred - b.Pred)) AS MeanAbsDiff
      FROM ok a JOIN ok b ON a.ID = b.ID AND a.SubmissionID < b.SubmissionID GROUP BY ALL)
SELECT ka.SubmissionID AS SubmissionA, kb.SubmissionID AS SubmissionB, coalesce(d.Shared, 0) AS Shared,
       d.MaxAbsDiff, d.MeanAbsDiff,
       coalesce(d.Shared, 0) = ka.n AND ka.n = kb.n AND coalesce(d.MaxAbsDiff, 0) = 0 AS Identical
FROM kept ka JOIN kept kb ON ka.SubmissionID < kb.SubmissionID
LEFT JOIN d ON d.A = ka.SubmissionID AND d.B = kb.SubmissionID
"""

SUBMISSION_ID_AUDIT = """
WITH req AS (SELECT ID, row_number() OVER () AS pos FROM matchup_requests),
per_id AS (SELECT s.SubmissionID, s.ID, count(*) AS n, min(RowSeq) AS first, any_value(r.pos) AS pos
           FROM submission_rows s LEFT JOIN req r ON r.ID = s.ID GROUP BY ALL),
ordr AS (SELECT SubmissionID, count(*) AS present,
                coalesce(bool_or(prev > pos), false) AS OutOfOrder
         FROM (SELECT *, lag(pos) OVER (PARTITION BY SubmissionID ORDER BY first) AS prev
               FROM per_id WHERE pos IS NOT NULL) GROUP BY ALL),
ids AS (SELECT SubmissionID, count(*) AS DistinctIDs, count(*) FILTER (WHERE pos IS NULL) AS ExtraIDs,
               count(*) FILTER (WHERE n > 1) AS RepeatedIDs FROM per_id GROUP BY ALL),
rws AS (SELECT SubmissionID, count(*) AS Rows,
               count(*) FILTER (WHERE Pred IS NULL OR isnan(Pred) OR Pred < 0 OR Pred > 1) AS BadPreds
        FROM submission_rows GROUP BY ALL)
SELECT r.SubmissionID, r.Rows, i.DistinctIDs,
       (SELECT count(*) FROM matchup_requests) - coalesce(o.present, 0) AS MissingIDs,
       i.ExtraIDs, i.RepeatedIDs, r.BadPreds, coalesce(o.OutOfOrder, false) AS OutOfOrder
FROM rws r JOIN ids i USING (SubmissionID) LEFT JOIN ordr o USING (SubmissionID)
"""

BRIER_CTE = f"""
{LATEST_CTE}, {TRUTH_CTE},
files AS (SELECT DISTINCT SubmissionID FROM submission_rows),
grid AS (SELECT f.SubmissionID, t.ID, t.Outcome FROM files f, truth t),
scored AS (SELECT g.SubmissionID, g.Outcome,
                  CASE WHEN l.Pred IS NULL OR isnan(l.Pred) OR l.Pred < 0 OR l.Pred > 1 THEN NULL
                       ELSE l.Pred END AS p
           FROM grid g LEFT JOIN latest l ON l.SubmissionID = g.SubmissionID AND l.ID = g.ID),
brier AS (SELECT f.SubmissionID, (SELECT count(*) FROM truth) AS Games,
                 coalesce(count(*) FILTER (WHERE s.p IS NULL), 0) AS Defaulted,
                 avg((coalesce(s.p, 0.5e0) - s.Outcome) ** 2) AS Brier
          FROM files f LEFT JOIN scored s USING (SubmissionID) GROUP BY ALL)
"""

SUBMISSION_BRIER_SCORE = f"WITH {BRIER_CTE} SELECT * FROM brier"

SUBMISSION_LEADERBOARD = f"""
WITH {BRIER_CTE}
SELECT SubmissionID, Brier, (rank() OVER (ORDER BY Brier))::INT AS Rank FROM brier
"""

PREDICTION_CALIBRATION_BINS = f"""
WITH {LATEST_CTE}, {TRUTH_CTE}
SELECT l.SubmissionID, least(floor(l.Pred * 10)::INT, 9) AS Bin, count(*) AS Games,
       avg(l.Pred) AS MeanPred, avg(t.Outcome) AS WinRate
FROM latest l JOIN truth t ON t.ID = l.ID
WHERE l.Pred IS NOT NULL AND NOT isnan(l.Pred) AND l.Pred >= 0 AND l.Pred <= 1
GROUP BY ALL
"""

PREDICTION_CSV_EXPORT = """
WITH req AS (SELECT ID, row_number() OVER () AS RowSeq FROM matchup_requests),
s AS (SELECT * FROM submission_rows WHERE SubmissionID = 'sub_00_00'
      QUALIFY row_number() OVER (PARTITION BY ID ORDER BY RowSeq DESC) = 1)
SELECT r.RowSeq, r.ID, CASE WHEN isnan(s.Pred) THEN NULL ELSE s.Pred END AS Pred
FROM req r LEFT JOIN s ON s.ID = r.ID
"""

SUBMISSION_VERIFICATION = f"""
WITH g AS (SELECT row_number() OVER (ORDER BY RowSeq) AS pos, ID, Pred FROM submission_rows
           WHERE SubmissionID = 'sub_00_01'),
r AS (SELECT row_number() OVER (ORDER BY RowSeq) AS pos, ID, Pred FROM submission_rows
      WHERE SubmissionID = 'sub_00_00'),
j AS (SELECT g.ID AS gid, g.Pred AS gp, r.ID AS rid, r.Pred AS rp,
             g.Pred IS NOT NULL AND NOT isnan(g.Pred) AND r.Pred IS NOT NULL AND NOT isnan(r.Pred) AS both_
      FROM g FULL JOIN r USING (pos))
SELECT count(*) AS Rows, max(abs(gp - rp)) FILTER (WHERE both_) AS MaxAbsDiff,
       avg(abs(gp - rp)) FILTER (WHERE both_) AS MeanAbsDiff,
       count(*) FILTER (WHERE NOT both_) AS MissingPreds,
       bool_and(both_ AND gp = rp) AS ExactMatch,
       sum({_digest('gid', 'gp')}) FILTER (WHERE gid IS NOT NULL)::VARCHAR AS FingerprintG,
       sum({_digest('rid', 'rp')}) FILTER (WHERE rid IS NOT NULL)::VARCHAR AS FingerprintR
FROM j
HAVING count(*) FILTER (WHERE gid IS NULL OR rid IS NULL OR gid <> rid) = 0
"""
