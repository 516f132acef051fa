import threading

import numpy as np
import pytest


@pytest.fixture(scope="module")
def synthetic():
    # Made-up regression data for checking the fitted penalties.
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 2)) * [3.0, 0.5] + [10.0, -2.0]
    y = 4.0 + 2.5 * x[:, 0] - 1.5 * x[:, 1] + rng.normal(size=200)
    return x, y


def test_preparation_report_accounts_for_every_candidate(spark, small_dir):
    from leaguecast.plans import features as FE
    from leaguecast.plans import prepare as PR
    rows = PR.preparation_report_job(spark, small_dir).collect()
    cands = PR.candidate_features(FE.build_feature_table_job(spark, small_dir))
    assert sorted(r.feature for r in rows) == sorted(cands)
    kept = [r for r in rows if r.kept]
    assert kept and all(r.scale > 0 and r.reason is None for r in kept)
    names = {r.feature for r in rows}
    assert all(r.partner in names for r in rows if r.reason == "correlated")
