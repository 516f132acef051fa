"""Summaries of seasons: their comparison is within its stated error, and only changed seasons are renewed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguecast.plans import checks as C
from leaguecast.plans import drift_history as DH
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.session import cut_lineage
from leaguecast.sources import tables


def _gap(a, b):
    """The exact two-sample statistic."""
    at = np.concatenate([a, b])
    return max(abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_all_pairs_of_seasons_are_within_the_error(spark, request, which):
    d = request.getfixturevalue(which)
    rows = C.rates_with_targets(spark, d).toPandas()
    seasons = sorted(rows["season"].unique())
    got = {(r["column_name"], r["season_a"], r["season_b"]): r for r in DH.drift_history_job(spark, d).collect()}
    assert len(got) == len(DH.COLUMNS) * len(seasons) * (len(seasons) - 1) // 2
    for (name, a, b), r in got.items():
        x, y = (rows.loc[rows["season"] == s, name].dropna().to_numpy(float) for s in (a, b))
        assert (r["n_a"], r["n_b"]) == (len(x), len(y)) and r["role"] == ("target" if name == "target_final_points" else "feature")
        if len(x) and len(y):
            assert r["statistic"] == pytest.approx(_gap(x, y), abs=0.005)
        else:
            assert r["statistic"] is None


def test_summaries_of_continuous_values_are_small_and_close(spark):
    # Made-up values: two shifted normal samples, one with a heavy tie.
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=20_000), np.append(rng.normal(0.1, 1.2, size=9_000), np.full(4_000, 0.3))
    rows = spark.createDataFrame([("a", float(v)) for v in x] + [("b", float(v)) for v in y] + [("b", None), ("b", float("nan"))], "season string, v double")
    stored = DH.summarise(rows, ["v"])
    assert stored.agg(F.max(F.size("points"))).first()[0] <= DH.STEPS + 1
    found = DH.compare_seasons(stored).first()
    assert (found["n_a"], found["n_b"]) == (20_000, 13_000)
    assert found["statistic"] == pytest.approx(_gap(x, y), abs=0.005)


def test_only_changed_seasons_are_renewed(spark, small_dir, tmp_path):
    store = str(tmp_path / "summaries")
    matches, competitions = R.clean_results(tables.match_results(spark, small_dir)), tables.competitions(spark, small_dir)
    seasons = DH.refresh_summaries(spark, matches, competitions, store)
    assert len(seasons) == 5
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert DH.refresh_summaries(spark, matches, competitions, store) == []
    changed = matches.withColumn("home_goals", F.when(F.col("season") == seasons[1], F.lit(0)).otherwise(F.col("home_goals")))
    assert DH.refresh_summaries(spark, changed, competitions, store) == [seasons[1]]
    kept = {p for p, at in files.items() if p.exists() and p.stat().st_mtime_ns == at}
    assert {p.parent.name for p in files.keys() - kept} == {f"season={seasons[1]}"}


def test_summaries_take_more_tasks_when_more_matches_changed(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "MATCHES_PER_PARTITION", 40)
    stored = []
    monkeypatch.setattr(DH, "cut_lineage", lambda df: stored.append(cut_lineage(df)) or stored[-1])
    matches = R.clean_results(tables.match_results(spark, small_dir))
    DH.refresh_summaries(spark, matches, tables.competitions(spark, small_dir), str(tmp_path / "summaries"))
    standings = next(df for df in stored if df.columns == S.STANDINGS_COLUMNS)
    assert standings.rdd.getNumPartitions() >= matches.count() / 40 > 8
