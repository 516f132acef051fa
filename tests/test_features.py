import pytest

from conftest import duck
from helpers import assert_same
from leaguecast.plans import features as FE

CASES = [
    (FE.cumulative_rates_job, FE.CUMULATIVE_RATES_SQL),
    (FE.rolling_form_job, FE.ROLLING_FORM_SQL),
    (FE.ewm_form_job, FE.EWM_FORM_SQL),
    (FE.venue_split_job, FE.VENUE_SPLIT_SQL),
    (FE.goal_patterns_job, FE.GOAL_PATTERNS_SQL),
    (FE.streaks_and_momentum_job, FE.STREAKS_AND_MOMENTUM_SQL),
    (FE.schedule_strength_job, FE.SCHEDULE_STRENGTH_SQL),
    (FE.tiered_performance_job, FE.TIERED_PERFORMANCE_SQL),
    (FE.pace_projection_job, FE.PACE_PROJECTION_SQL),
    (FE.final_targets_job, FE.FINAL_TARGETS_SQL),
    (FE.interaction_features_job, FE.INTERACTION_FEATURES_SQL),
    (FE.expanding_match_stats_job, FE.EXPANDING_MATCH_STATS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_equal_statistics_have_no_spread(spark):
    # Made-up running sums of seven equal values, whose squares do not add up exactly.
    value = 61.3
    total, squares = sum([value] * 7), sum([value * value] * 7)
    row = spark.createDataFrame([((7, total, squares),)], "hist struct<st_n_x:int,st_s_x:double,st_q_x:double>")
    assert row.select(FE._stat_values("x")[2]).first()[0] == 0.0
