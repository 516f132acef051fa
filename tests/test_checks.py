import pytest

from conftest import duck
from helpers import assert_same
from leaguecast.plans import checks as C
from leaguecast.plans import drift as D

CASES = [
    (C.mixed_nulls_job, C.MIXED_NULLS_SQL),
    (C.special_characters_job, C.SPECIAL_CHARACTERS_SQL),
    (C.mixed_types_job, C.MIXED_TYPES_SQL),
    (C.string_length_outliers_job, C.STRING_LENGTH_OUTLIERS_SQL),
    (C.string_variants_job, C.STRING_VARIANTS_SQL),
    (C.duplicate_rows_job, C.DUPLICATE_ROWS_SQL),
    (C.feature_profile_job, C.FEATURE_PROFILE_SQL),
    (C.prune_sparse_job, C.PRUNE_SPARSE_SQL),
    (C.prune_correlated_job, C.PRUNE_CORRELATED_SQL),
    (C.correlated_pairs_job, C.CORRELATED_PAIRS_SQL),
    (C.constant_columns_job, C.CONSTANT_COLUMNS_SQL),
    (C.median_impute_job, C.MEDIAN_IMPUTE_SQL),
    (C.standardize_job, C.STANDARDIZE_SQL),
    (C.outlier_rows_job, C.OUTLIER_ROWS_SQL),
    (C.unseen_categories_job, C.UNSEEN_CATEGORIES_SQL),
    (C.sample_overlap_job, C.SAMPLE_OVERLAP_SQL),
    (C.predictive_power_job, C.PREDICTIVE_POWER_SQL),
    (D.ks_drift_job, D.KS_DRIFT_SQL),
    (D.moment_shift_job, D.MOMENT_SHIFT_SQL),
    (D.correlation_shift_job, D.CORRELATION_SHIFT_SQL),
    (D.retrain_decision_job, D.RETRAIN_DECISION_SQL),
    (D.size_comparison_job, D.SIZE_COMPARISON_SQL),
    (D.split_drift_job, D.SPLIT_DRIFT_SQL),
    (C.predictive_power_change_job, C.PREDICTIVE_POWER_CHANGE_SQL),
    (C.conflicting_labels_job, C.CONFLICTING_LABELS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)
