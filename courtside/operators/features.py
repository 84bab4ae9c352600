"""The per-team-season feature table that feeds the win-probability models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.context import conference_strength, context_features, late_form
from courtside.operators.rankings import ranking_consensus
from courtside.operators.ratings import elo_ratings
from courtside.operators.seeds import seed_numbers
from courtside.operators.team_stats import STATS_COLUMNS, team_season_stats
from courtside.session import checkpoint_root

TEAM_KEY = ["League", "Season", "TeamID"]
CONTEXT_COLUMNS = ["Seed", "Elo", "Conf_Avg_Elo", "LateWinRate",
                   "OrdinalRank_mean", "OrdinalRank_min", "OrdinalRank_std"]
FEATURE_TABLE_COLUMNS = STATS_COLUMNS + CONTEXT_COLUMNS

# Gap fills: no seed row 20, no rating 1400, no ranking 175 (mean and best) and 0 (spread).
SEED_FILL = 20.0
ELO_FILL = 1400.0
RANK_FILL = 175.0


def membership_key_check(seeds: DataFrame, conferences: DataFrame) -> DataFrame:
    """Team-seasons listed more than once in the seed or conference table.

    ``Distinct`` counts distinct values with null counted as a value.
    """
    def dupes(df, value, name):
        return (df.groupBy(*TEAM_KEY)
                .agg(F.count(F.lit(1)).alias("Rows"),
                     (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).alias("Distinct"))
                .filter(F.col("Rows") > 1)
                .select(F.lit(name).alias("SourceTable"), *TEAM_KEY, "Rows", "Distinct"))
    return dupes(seeds, "Seed", "tourney_seeds").unionByName(
        dupes(conferences, "ConfAbbrev", "team_conferences"))


def assemble_features(stats: DataFrame, seeds: DataFrame, elo: DataFrame,
                      context: DataFrame, consensus: DataFrame | None) -> DataFrame:
    """Left-join the side features onto the box-score profile and fill the gaps.

    Repeated seed or conference rows multiply feature rows, exactly like the
    lookups they come from; ``membership_key_check`` finds them beforehand.
    """
    out = (stats
           .join(seed_numbers(seeds).select(*TEAM_KEY, "SeedNum"), TEAM_KEY, "left")
           .join(elo.select(*TEAM_KEY, "Elo"), TEAM_KEY, "left")
           .join(context.select(*TEAM_KEY, "Conf_Avg_Elo", "LateWinRate"), TEAM_KEY, "left"))
    if consensus is not None:
        out = out.join(consensus.select(*TEAM_KEY, "OrdinalRank_mean", "OrdinalRank_min",
                                        "OrdinalRank_std"), TEAM_KEY, "left")
    else:
        out = out.withColumns({c: F.lit(None).cast("double") for c in
                               ("OrdinalRank_mean", "OrdinalRank_min", "OrdinalRank_std")})
    fills = {"SeedNum": SEED_FILL, "Elo": ELO_FILL, "Conf_Avg_Elo": 0.0, "LateWinRate": 0.0,
             "OrdinalRank_mean": RANK_FILL, "OrdinalRank_min": RANK_FILL, "OrdinalRank_std": 0.0}
    filled = [F.coalesce(F.col(c), F.lit(v)).alias("Seed" if c == "SeedNum" else c)
              for c, v in fills.items()]
    stats_cols = [F.coalesce(F.col(c), F.lit(0)).alias(c) if c not in TEAM_KEY else F.col(c)
                  for c in STATS_COLUMNS]
    return out.select(*stats_cols, *filled)


def team_feature_table(games: DataFrame, seeds: DataFrame, conferences: DataFrame,
                       ordinals: DataFrame | None, elo: DataFrame | None = None,
                       reject_duplicate_keys: bool = False) -> DataFrame:
    """Full feature table from current valid games and the side tables.

    The ratings are needed twice (directly and through conference strength),
    so unless ``elo`` is passed they are computed once and checkpointed to
    the session's checkpoint folder; they are one row per team and season,
    small beside the games.
    """
    if reject_duplicate_keys:
        bad = membership_key_check(seeds, conferences).limit(1).collect()
        if bad:
            raise ValueError(f"duplicate seed or conference keys, e.g. {bad[0].asDict()}")
    if elo is None:
        checkpoint_root(games.sparkSession)
        elo = elo_ratings(games).checkpoint(eager=True)
    stats = team_season_stats(games)
    strength = conference_strength(elo, conferences)
    context = context_features(conferences, strength, late_form(games))
    consensus = ranking_consensus(ordinals) if ordinals is not None else None
    return assemble_features(stats, seeds, elo, context, consensus)
