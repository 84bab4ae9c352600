import pytest

from courtside.plans import features as jobs
from courtside.plans import features_sql as sql
from oracle import assert_same, duck

CASES = [
    ("game_efficiency", sql.GAME_EFFICIENCY),
    ("team_season_stats", sql.TEAM_SEASON_STATS),
    ("seed_numbers", sql.SEED_NUMBERS),
    ("late_form", sql.LATE_FORM),
    ("ranking_consensus", sql.RANKING_CONSENSUS),
    ("elo_ratings", sql.ELO_RATINGS),
    ("elo_ratings_custom", sql.ELO_RATINGS_CUSTOM),
    ("elo_game_log", sql.ELO_GAME_LOG),
    ("conference_strength", sql.CONFERENCE_STRENGTH),
    ("context_features", sql.CONTEXT_FEATURES),
    ("membership_key_check", sql.MEMBERSHIP_KEY_CHECK),
    ("team_feature_build", sql.TEAM_FEATURE_BUILD),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, odd, name, query):
    for folder in (sf01, odd):
        assert_same(getattr(jobs, name)(spark, folder), duck(folder, query))
