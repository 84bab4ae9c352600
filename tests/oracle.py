"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["game_results", "tourney_results", "tourney_seeds", "team_conferences",
          "rank_ordinals", "season_calendar", "matchup_requests", "submission_rows"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    key = lambda r: tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in r)
    return sorted(out, key=key)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                if hasattr(x, "tzinfo") or hasattr(y, "tzinfo"):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                    x = x.tz_localize("UTC") if x.tzinfo is None else x
                    y = y.tz_localize("UTC") if y.tzinfo is None else y
                assert x == y, (c, ra, rb)


def team_rank_lists(folder: str) -> dict:
    """(League, Season, TeamID) -> sorted list of every OrdinalRank (repeats kept)."""
    rows = duckdb.connect().sql(f"""
        SELECT League, Season, TeamID, list(OrdinalRank ORDER BY OrdinalRank) AS r
        FROM read_parquet('{folder}/rank_ordinals.parquet') GROUP BY ALL""").fetchall()
    return {(a, b, c): list(d) for a, b, c, d in rows}
