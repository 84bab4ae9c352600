"""Declared schemas of the input tables and a validating Parquet reader.

Columns are always bound by name: a table may carry extra columns in any
order, but every declared column must be present with a compatible type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BOX = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]
BOX_COUNTS = _BOX

_GAME_COLUMNS = (
    ["GameID bigint", "League string", "Season int", "DayNum int", "WTeamID bigint",
     "WScore int", "LTeamID bigint", "LScore int", "WLoc string", "NumOT int"]
    + [f"W{c} int" for c in _BOX] + [f"L{c} int" for c in _BOX]
    + ["LoadedAt timestamp"]
)

TABLE_SCHEMAS: dict[str, str] = {
    "game_results": ", ".join(_GAME_COLUMNS),
    "tourney_results": ", ".join(_GAME_COLUMNS),
    "tourney_seeds": "League string, Season int, Seed string, TeamID bigint",
    "team_conferences": "League string, Season int, TeamID bigint, ConfAbbrev string",
    "rank_ordinals": ("League string, Season int, RankingDayNum int, SystemName string, "
                      "TeamID bigint, OrdinalRank int"),
    "season_calendar": ("League string, Season int, DayZero date, RegionW string, "
                        "RegionX string, RegionY string, RegionZ string"),
    "tourney_slots": ("League string, Season int, Slot string, Round int, StrongSeed string, "
                      "WeakSeed string"),
    "matchup_requests": "ID string, Pred double",
    "submission_rows": "SubmissionID string, RowSeq bigint, ID string, Pred double",
}

GAME_COLUMNS = [c.split(" ")[0] for c in _GAME_COLUMNS]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def validate_columns(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    Raises ``ValueError`` naming every missing column, so a renamed or
    dropped feed column fails the job before any work is done.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{what}: missing columns {missing}")
    return df.select(*[
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, validated by name."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return validate_columns(df, schema_of(name), name)


def read_file_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and number its rows in stored order (``RowSeq`` from 1); columns that are not declared are kept.

    The number comes from the file name, the split start and the position in
    the split, so it is exact for any number of files and splits, without
    moving the rows to one task: the split counts are summed in a small
    per-split aggregate and joined back.
    """
    df = (spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
          .withColumn("_file", F.col("_metadata.file_path"))
          .withColumn("_start", F.col("_metadata.file_block_start")))
    declared = StructType.fromDDL(TABLE_SCHEMAS[name])
    known = {f.name.lower() for f in declared.fields} | {"rowseq"}
    for field in df.schema.fields:
        if field.name.lower() not in known:
            declared = declared.add(field)
    df = validate_columns(df, declared, name)
    return number_rows(df, ["_file", "_start"]).drop("_file", "_start")


def number_rows(df: DataFrame, split_cols: list[str], name: str = "RowSeq") -> DataFrame:
    """Add a dense number ``name`` (from 1) in (split columns, in-split order) order.

    ``monotonically_increasing_id`` orders rows inside a task; per-split row
    counts (one small row per split) give each split's offset through a
    running sum.  Nothing but the per-split counts is brought together; the
    offsets table has one row per split, so adaptive execution broadcasts it
    when its measured size allows.
    """
    return number_tagged(df.withColumn("_mono", F.monotonically_increasing_id()), split_cols, name)


def number_tagged(tagged: DataFrame, split_cols: list[str], name: str = "RowSeq") -> DataFrame:
    """``number_rows`` for rows that already carry their increasing id as ``_mono``."""
    from pyspark.sql import Window

    splits = tagged.groupBy(*split_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_lo"))
    w = Window.orderBy(*split_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split_cols, "_lo", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, split_cols)
            .withColumn(name, F.col("_off") + (F.col("_mono") - F.col("_lo")) + 1)
            .drop("_mono", "_lo", "_off"))
