import statistics

import pytest

from leaguecast.operators import ordered
from leaguecast.plans import prepare as PR


def test_kept_duplicate_does_not_depend_on_row_order(spark):
    # Repeated panel keys made up for the test; they differ in the last column only.
    rows = [("L", "2020-2021", "t", 12, 1, 1, 1, v) for v in (3, None, 2, 5)] + [("L", "2020-2021", "u", 12, 1, 1, 1, 9)]
    schema = "league string, season string, team string, gameweek int, a int, b int, c int, d int"
    for given in (rows, rows[::-1]):
        kept = PR.first_per_key(spark.createDataFrame(given, schema)).collect()
        assert {(r.team, r.d) for r in kept} == {("t", 2), ("u", 9)}


def test_medians_of_wide_tables_are_exact_and_order_few_values(spark, monkeypatch):
    # Made-up columns: many values, one value, both signs, missing values, no value.
    x = [(-1) ** i * (i * 37 % 1000) / 7 for i in range(1000)]
    rows = [(v, 3, None if i % 3 else v, float("nan") if i % 2 else abs(v), -0.0 if i < 500 else 0.0, None) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b int, c double, d double, e double, f double").repartition(3)
    ordered_rows = []
    plain = ordered.ordered_running_sums
    monkeypatch.setattr(ordered, "ordered_running_sums", lambda counts, *rest: ordered_rows.append(counts.count()) or plain(counts, *rest))
    got = ordered.exact_medians(df, df.columns)
    want = [statistics.median(x), 3.0, statistics.median(x[::3]), statistics.median(map(abs, x[::2])), 0.0]
    assert [got[c] for c in "abcde"] == pytest.approx(want, abs=1e-12) and got["f"] is None
    assert ordered_rows[0] < 50
