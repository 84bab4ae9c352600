"""What the jobs write beside the rows that they return."""

import pandas as pd
import pytest

from courtside.plans import features, reports
from courtside.plans.inputs import Inputs
from oracle import assert_same


def test_feature_table_is_written(spark, odd, scratch):
    table = features.team_feature_build(spark, odd, output=f"{scratch}/features")
    assert table.count() > 0
    assert_same(spark.read.parquet(f"{scratch}/features"), table.toPandas())


def test_rows_without_a_calendar_are_written(spark, odd, scratch):
    inp = Inputs(spark, odd)
    for table in ("game_results", "season_calendar"):
        df = inp.table(table)
        df.filter("League <> 'M' OR Season <> 2015" if table == "season_calendar" else "true").write.parquet(f"{scratch}/in/{table}.parquet")
    rows = reports.late_arrival_report(spark, f"{scratch}/in", flagged=f"{scratch}/flagged").filter("League = 'M' AND Season = 2015")
    assert [(r.LateRows, r.MaxDelayHours) for r in rows.collect()] == [(0, None)]
    assert spark.read.parquet(f"{scratch}/flagged").count() == inp.raw_games.filter("League = 'M' AND Season = 2015").count() > 0
