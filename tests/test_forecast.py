import pytest

from conftest import duck
from helpers import assert_same
from leaguecast.plans import evaluate as EV
from leaguecast.plans import forecast as FC
from leaguecast.plans import splits as SP

CASES = [
    (FC.weekly_forecasts_job, FC.WEEKLY_FORECASTS_SQL),
    (FC.forecast_store_latest_job, FC.FORECAST_STORE_LATEST_SQL),
    (FC.forecast_vs_actual_job, FC.FORECAST_VS_ACTUAL_SQL),
    (FC.latest_forecast_job, FC.LATEST_FORECAST_SQL),
    (FC.table_zones_job, FC.TABLE_ZONES_SQL),
    (FC.forecast_scorecard_job, FC.FORECAST_SCORECARD_SQL),
    (FC.forecast_volatility_job, FC.FORECAST_VOLATILITY_SQL),
    (FC.early_vs_late_job, FC.EARLY_VS_LATE_SQL),
    (FC.rank_matrix_job, FC.RANK_MATRIX_SQL),
    (FC.published_table_job, FC.PUBLISHED_TABLE_SQL),
    (FC.season_headlines_job, FC.SEASON_HEADLINES_SQL),
    (FC.forecast_json_export_job, FC.FORECAST_JSON_EXPORT_SQL),
    (FC.voting_ensemble_job, FC.VOTING_ENSEMBLE_SQL),
    (SP.temporal_split_job, SP.TEMPORAL_SPLIT_SQL),
    (SP.split_leakage_job, SP.SPLIT_LEAKAGE_SQL),
    (SP.label_shift_job, SP.LABEL_SHIFT_SQL),
    (SP.split_summary_job, SP.SPLIT_SUMMARY_SQL),
    (EV.regression_metrics_job, EV.REGRESSION_METRICS_SQL),
    (EV.residual_summary_job, EV.RESIDUAL_SUMMARY_SQL),
    (EV.error_by_gameweek_job, EV.ERROR_BY_GAMEWEEK_SQL),
    (EV.error_by_range_job, EV.ERROR_BY_RANGE_SQL),
    (EV.best_worst_forecasts_job, EV.BEST_WORST_FORECASTS_SQL),
    (EV.model_leaderboard_job, EV.MODEL_LEADERBOARD_SQL),
    (EV.champion_challenger_job, EV.CHAMPION_CHALLENGER_SQL),
    (EV.generalization_gap_job, EV.GENERALIZATION_GAP_SQL),
    (EV.naive_model_comparison_job, EV.NAIVE_MODEL_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_forecast_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_approx_quantiles_within_rank_tolerance(spark, odd_dir):
    import numpy as np

    out = {r["model_name"]: r for r in EV.approx_error_quantiles_job(spark, odd_dir).collect()}
    con = duck(odd_dir)
    pairs = con.sql(f"SELECT model_name, abs(actual - predicted) AS e FROM ({EV.PAIRS_SQL})").fetchall()
    by_model = {}
    for m, e in pairs:
        by_model.setdefault(m, []).append(e)
    for m, es in by_model.items():
        es = np.sort(np.array(es))
        n = len(es)
        assert out[m]["n"] == n
        for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            v = out[m][name]
            positions = np.nonzero(np.isclose(es, v, rtol=0, atol=1e-12))[0] + 1
            assert positions.size, (m, name, v)
            assert np.min(np.abs(positions - p * n)) <= max(0.001 * n, 1), (m, name)
