"""Pairwise Pearson correlation of many columns in one pass.

One aggregate per column pair does not scale past a few dozen columns (k
columns make k(k-1)/2 pairs), and ``pyspark.ml.stat.Correlation`` cannot
skip nulls pair by pair. Here every task folds its Arrow batches into k x k
matrices of masked co-moments with NumPy, emits one row per pair, and Spark
sums those rows across tasks. Only the pair table (k² rows per task) moves,
never the data.

Values are centred on the global column means first, so the raw moments
summed here do not lose precision to large offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.functions.columns import nan_to_null

_MOMENTS = ("n", "sx", "sy", "sxx", "syy", "sxy")
# Below this share of the raw second moment a centred variance is rounding noise.
_ZERO_VARIANCE = 1e-10


def _fold(k: int):
    def run(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for batch in batches:
            x = np.column_stack([
                batch.column(i).to_numpy(zero_copy_only=False).astype("float64") for i in range(k)
            ]) if batch.num_rows else np.zeros((0, k))
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        ii, jj = np.triu_indices(k, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ii.astype("int32")), pa.array(jj.astype("int32")),
             pa.array(n[ii, jj]), pa.array(sx[ii, jj]), pa.array(sx[jj, ii]),
             pa.array(sxx[ii, jj]), pa.array(sxx[jj, ii]), pa.array(sxy[ii, jj])],
            names=["i", "j", *_MOMENTS],
        )
    return run


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per pair i < j of ``columns`` (0-based positions):
    ``column_a, column_b, i, j, n, r``.

    ``r`` is Pearson's r over rows where both values are non-null (NaN counts
    as null); null with under two such rows or when either side has zero
    variance on them.
    """
    cols = list(columns)
    k = len(cols)
    means = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    centred = df.select(*[
        (nan_to_null(F.col(c).cast("double")) - F.lit(means[i] if means[i] is not None else 0.0)).alias(f"_c{i}")
        for i, c in enumerate(cols)
    ])
    schema = "i int, j int, " + ", ".join(f"{m} double" for m in _MOMENTS)
    parts = centred.mapInArrow(_fold(k), schema)
    sums = parts.groupBy("i", "j").agg(*[F.sum(m).alias(m) for m in _MOMENTS])
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    var_x = F.col("sxx") - sx * sx / n
    var_y = F.col("syy") - sy * sy / n
    cov = F.col("sxy") - sx * sy / n
    defined = (n >= 2) & (var_x > F.col("sxx") * _ZERO_VARIANCE) & (var_y > F.col("syy") * _ZERO_VARIANCE)
    r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_x * var_y))))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(
        F.get(names, F.col("i")).alias("column_a"), F.get(names, F.col("j")).alias("column_b"),
        "i", "j", n.cast("long").alias("n"), r.alias("r"),
    )
