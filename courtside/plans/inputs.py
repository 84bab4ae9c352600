"""Shared inputs of the jobs, read lazily from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.games import current_games
from courtside.sources.tables import read_file_rows, read_table


# Tables this library wrote below the checkpoint root for a given input
# folder state, shared by the jobs of one session (e.g. the stored feature
# table that several matchup and model jobs read).
_STORED: dict = {}


def folder_state(folder: str) -> tuple:
    """Paths, sizes and modification times of all files below a local folder (empty if not local)."""
    import os

    paths = [os.path.join(top, name) for top, _, names in os.walk(folder, followlinks=True) for name in names]
    return tuple(sorted((p, os.stat(p).st_size, os.stat(p).st_mtime_ns) for p in paths))


class Inputs:
    """Lazily read tables of one folder; derived inputs are built once per object."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict | None = None):
        """``tables`` optionally supplies already-read tables by name (e.g. from CSV files)."""
        self.spark = spark
        self.folder = folder
        self._cache: dict = {}
        self._given = dict(tables or {})

    def stored(self, kind: str, build):
        """A table written once per session and input-folder state by ``build(path)``, read back."""
        from courtside.session import fresh_folder

        state = folder_state(self.folder) if not self._given else None
        key = (kind, self.folder, state, id(self.spark))
        if state and key in _STORED:
            return _STORED[key]
        if kind not in self._cache:
            path = fresh_folder(self.spark, kind)
            build(path)
            self._cache[kind] = self.spark.read.parquet(path)
            if state:
                _STORED[key] = self._cache[kind]
        return self._cache[kind]

    def has(self, name: str) -> bool:
        return name in self._given if self._given else True

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self._given:
                df = self._given[name]
                self._cache[name] = df.drop("RowSeq") if "RowSeq" in df.columns else df
            else:
                self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def numbered(self, name: str) -> DataFrame:
        """A table with ``RowSeq``, its row position in stored order from 1."""
        key = f"{name}#numbered"
        if key not in self._cache:
            if self._given:
                self._cache[key] = self._given[name]
            else:
                self._cache[key] = read_file_rows(self.spark, self.folder, name)
        return self._cache[key]

    @property
    def raw_games(self) -> DataFrame:
        return self.table("game_results")

    @property
    def games(self) -> DataFrame:
        """Current valid regular-season games (latest row per GameID, valid scores and teams)."""
        if "games" not in self._cache:
            self._cache["games"] = current_games(self.raw_games)
        return self._cache["games"]

    def stored_games(self) -> DataFrame:
        """Current valid games written once below the checkpoint root and read back.

        Jobs that use the games several times (profile, late form, ratings)
        then shuffle the feed once for the latest-row selection instead of
        once per use, and read only the columns each use needs.
        """
        return self.stored("current-games", lambda path: self.games.write.parquet(path))

    @property
    def tourney(self) -> DataFrame:
        return self.table("tourney_results")

    @property
    def seeds(self) -> DataFrame:
        return self.table("tourney_seeds")

    @property
    def conferences(self) -> DataFrame:
        return self.table("team_conferences")

    @property
    def ordinals(self) -> DataFrame | None:
        """Published rankings, or None when the inputs have none."""
        return self.table("rank_ordinals") if self.has("rank_ordinals") else None

    @property
    def calendar(self) -> DataFrame:
        return self.table("season_calendar")

    @property
    def requests(self) -> DataFrame:
        return self.table("matchup_requests")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submission_rows")
