import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same, count_calls, spark_rows, _sort_key, _same
from leaguecast.plans import features as FE
from leaguecast.plans import forecast as FC
from leaguecast.plans import splits as SP
from leaguecast.plans import standings as SD
from leaguecast.plans import stores as ST
from leaguecast.plans import validate as V
from leaguecast.sources import tables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_histograms_and_split_rounds_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(ST.value_histograms_job(spark, d), duck(d), ST.VALUE_HISTOGRAMS_SQL)
    assert_same(ST.split_rounds_job(spark, d), duck(d), ST.SPLIT_ROUNDS_SQL)


def test_histograms_build_the_standings_once(spark, small_dir, monkeypatch):
    built = count_calls(monkeypatch, SD, "build_standings")
    ST.value_histograms_job(spark, small_dir)
    assert len(built) == 1


def _same_rows(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb and len(ra) == len(rb)
    ra.sort(key=_sort_key)
    rb.sort(key=_sort_key)
    assert all(_same(x, y, 1e-9) for x, y in zip(ra, rb))


def test_feature_store_round_trip(spark, small_dir):
    table = FE.build_feature_table_job(spark, small_dir)
    back = ST.feature_store_roundtrip(table, os.path.join(tempfile.mkdtemp(prefix="fs-test-"), "features"))
    _same_rows(back, table)


def test_forecast_store_round_trip(spark, odd_dir):
    log = tables.forecast_log(spark, odd_dir)
    back = ST.forecast_store_roundtrip(log, os.path.join(tempfile.mkdtemp(prefix="fc-test-"), "store"))
    _same_rows(back, FC.forecast_store_latest(log))


def test_season_csvs_read_back_with_differing_headers(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    stats = tables.match_stats(spark, small_dir)
    for season, drop in (("2021-2022", ["home_won_contest", "away_won_contest"]), ("2022-2023", [])):
        part = stats.filter(stats.season == season).drop("season", *drop)
        part.write.option("header", "true").csv(os.path.join(folder, f"season={season}"))
    back = ST.read_season_csvs(spark, folder).select(*stats.columns)
    _same_rows(back, stats.filter(stats.season.isin("2021-2022", "2022-2023")))


def test_split_store_round_trip_and_pruned_read(spark, small_dir):
    from leaguecast.plans import prepare as PR
    prepared, _ = PR.prepared_from_tables(spark, small_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="split-test-"), "splits")
    ST.write_splits(prepared, path)
    _same_rows(ST.read_split(spark, path).select(*prepared.columns), prepared)
    train = ST.read_split(spark, path, "train")
    plan = train._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "train" in plan
    assert {r.split for r in train.select("split").distinct().collect()} == {"train"}


def test_report_store_writes_reports_and_audit(spark, small_dir):
    from leaguecast.plans import splits as SP
    audit = ST.report_store_job(spark, small_dir).collect()
    assert len(audit) == 1
    sizes = {r.split: r.rows for r in audit[0].sizes}
    expected = {r.split: r.rows for r in SP.split_summary_job(spark, small_dir).collect()}
    assert sizes == expected
    assert all(not r.leak for r in audit[0].leakage)


def test_stored_and_exported_tables_read_back_the_same(spark, small_dir):
    assert_same(ST.standings_store_job(spark, small_dir), duck(small_dir), SD.STANDINGS_SQL)
    assert_same(ST.forecast_store_job(spark, small_dir), duck(small_dir), FC.FORECAST_STORE_LATEST_SQL)
    assert_same(ST.forecast_json_job(spark, small_dir), duck(small_dir), FC.FORECAST_JSON_EXPORT_SQL)
    assert_same(ST.validation_report_job(spark, small_dir), duck(small_dir), V.VALIDATION_SUMMARY_SQL)


def test_split_of_no_seasons_is_an_error(spark):
    with pytest.raises(Exception, match="at least 3 distinct seasons"):
        SP.temporal_split(spark.createDataFrame([], "season string")).collect()


def test_forecast_evolution_matches_sql(spark, odd_dir):
    assert_same(ST.forecast_evolution_job(spark, odd_dir), duck(odd_dir), ST.FORECAST_EVOLUTION_SQL)


def test_exports_write_one_file_for_each_league_season(spark, tmp_path):
    rows = [(f"L{i % 3}", "2023-2024", i, f"T{i}", i, 1.0 * i) for i in range(60)]
    weekly = spark.createDataFrame(rows, "league string, season string, gameweek int, team string, predicted_rank int, "
                                         "predicted_final_points double").repartition(5)
    ST.write_forecast_evolution(weekly, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").rglob("*.csv"))) == 3
    FC.write_forecast_json(FC.forecast_json_rows(weekly).repartition(5), str(tmp_path / "json"))
    assert len(list((tmp_path / "json").rglob("*.json"))) == 3


def test_forecast_evolution_csv_keeps_every_value(spark, tmp_path):
    # Team names made up to hold what CSV files tend to change.
    teams = [" lead", "trail  ", "a  b", 'say "hi"', "x,y", "line\nbreak", "cr\rlf\r\n", "Ünïon", "", None, "\\", '"', "#1"]
    rows = [("L/1", "2023-2024", 10, t, None if i % 3 else i, None if i % 4 == 1 else 1 / 3 + i) for i, t in enumerate(teams)]
    table = spark.createDataFrame(rows, "league string, season string, gameweek int, team string, predicted_rank int, "
                                        "predicted_final_points double")
    path = str(tmp_path / "evolution")
    other = table.withColumn("season", F.lit("2022-2023"))
    for part in (other, table, table):
        ST.write_forecast_evolution(part, path)
    _same_rows(ST.read_forecast_evolution(spark, path), table.unionByName(other))
