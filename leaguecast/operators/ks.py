"""Two-sample Kolmogorov–Smirnov statistic for many columns at once.

Values of both samples are reduced to counts per (column, value), then the
two empirical distribution functions are running sums in value order from
:func:`leaguecast.operators.ordered.ordered_running_sums`, which never sorts
a whole column in one task. D is the largest gap between the two functions
over the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import ordered_running_sums


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided p-value: 2·Σ(−1)^(k−1)·exp(−2k²λ²), λ = D·√(nm/(n+m));
    1 when λ < 0.2, where the series has not converged."""
    lam = d * F.sqrt(n * m / (n + m))
    # The series as one higher-order aggregate, so the generated code stays small.
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam))
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def two_sample_ks(long: DataFrame, group: str = "column_name", value: str = "value",
                  sample: str = "sample") -> DataFrame:
    """Per group: ``n_a``, ``n_b`` (non-null values of sample ``'a'`` and ``'b'``)
    and ``statistic`` = max |F_a(x) − F_b(x)|.

    ``long`` holds one row per value with its group and a ``sample`` of
    ``'a'`` or ``'b'``. Groups empty in one sample get a null statistic.
    """
    v = F.col(value).cast("double")
    counts = (long.select(F.col(group), v.alias("_v"), F.col(sample))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .groupBy(group, "_v").agg(F.count_if(F.col(sample) == "a").alias("_ca"),
                                        F.count_if(F.col(sample) == "b").alias("_cb")))
    run = ordered_running_sums(counts, [group], "_v", ["_ca", "_cb"])
    gap = F.abs(F.try_divide(F.col("cum__ca"), F.col("total__ca")) - F.try_divide(F.col("cum__cb"), F.col("total__cb")))
    return run.groupBy(group).agg(
        F.max("total__ca").cast("long").alias("n_a"),
        F.max("total__cb").cast("long").alias("n_b"),
        F.max(gap).alias("statistic"),
    )
