"""Distributed running totals in value order, and exact quantiles built on them.

A plain window ordered by value puts a whole group in one task, and Spark's
exact ``percentile`` aggregate holds every distinct value of a group in one
final task. Both fail when one group (a model, a round across all leagues)
holds a large share of all rows. Here each group's values are cut into
narrow value ranges by an order-preserving bucket key:

1. rows are first reduced to one row per (group, distinct value) with
   partial aggregation, so repeated values never travel twice;
2. per-range totals form a small table whose prefix sums give each range's
   offset within its group;
3. running sums inside a range are a window over (group, range), whose size
   is bounded by the distinct values of one narrow range.

No step sorts a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import nan_to_null

# Buckets per power of two: neighbouring values within about 0.3% share a range.
BUCKETS_PER_OCTAVE = 256
_RANGE_BITS = 44  # lowest bits of a double that values of one range may differ in: neighbours within about 0.4%
_OFFSET = 300_000  # keeps log2 buckets of the smallest positive double above zero
_MAX_KEY = 10_000_000


def value_bucket(c: Column) -> Column:
    """A non-decreasing BIGINT function of a double: zero, then log2 ranges by sign."""
    mag = F.floor(F.log2(F.abs(c)) * BUCKETS_PER_OCTAVE) + _OFFSET + 1
    return (F.when(c == 0, F.lit(0))
            .when(c == float("inf"), F.lit(_MAX_KEY))
            .when(c == float("-inf"), F.lit(-_MAX_KEY))
            .when(c > 0, mag)
            .otherwise(-mag)).cast("long")


def ordered_running_sums(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``cum_<c>`` (sum over rows of the group with value <= this row's value)
    and ``total_<c>`` for each of ``sum_cols``.

    ``df`` must hold one row per (group, value); rows with a null value are
    dropped.
    """
    g = list(group_cols)
    rows = df.filter(F.col(value_col).isNotNull()).withColumn("_bucket", value_bucket(F.col(value_col)))
    per_bucket = rows.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_b_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
    )
    within = Window.partitionBy(*g, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(offsets, [*g, "_bucket"])
    return joined.select(
        *[c for c in rows.columns if c != "_bucket"],
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sum_cols],
        *[F.col(f"total_{c}") for c in sum_cols],
    )


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Mapping[str, float]
) -> DataFrame:
    """Per group: ``n`` (non-null values) and, for each name in ``probs``, the
    quantile interpolated linearly at position p·(n − 1) counted from 0.

    Groups with no non-null value are absent.
    """
    g = list(group_cols)
    counts = (df.select(*g, F.col(value_col).cast("double").alias("_v"))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))
    return _quantiles_of_counts(counts, g, probs)


def _quantiles_of_counts(counts: DataFrame, g: list[str], probs: Mapping[str, float]) -> DataFrame:
    """:func:`exact_quantiles` of values ``_v`` that occur ``_c`` times, one row for each group and value."""
    run = ordered_running_sums(counts, g, "_v", ["_c"])
    n = F.col("total__c")
    start = F.col("cum__c") - F.col("_c")  # first 0-based position holding this value
    picks = []
    hits = []
    for name, p in probs.items():
        t = F.lit(p) * (n - 1)
        lo, hi = F.floor(t), F.ceil(t)
        in_lo = (start <= lo) & (lo < F.col("cum__c"))
        in_hi = (start <= hi) & (hi < F.col("cum__c"))
        hits += [in_lo, in_hi]
        picks += [
            F.when(in_lo, F.col("_v")).alias(f"_lo_{name}"),
            F.when(in_hi, F.col("_v")).alias(f"_hi_{name}"),
            (t - lo).alias(f"_fr_{name}"),
        ]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    chosen = run.filter(any_hit).select(*g, n.alias("n"), *picks)
    agg = chosen.groupBy(*g).agg(
        F.max("n").alias("n"),
        *[F.max(f"_lo_{k}").alias(f"_lo_{k}") for k in probs],
        *[F.max(f"_hi_{k}").alias(f"_hi_{k}") for k in probs],
        *[F.max(f"_fr_{k}").alias(f"_fr_{k}") for k in probs],
    )
    return agg.select(
        *g, "n",
        *[(F.col(f"_lo_{k}") + F.col(f"_fr_{k}") * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).alias(k)
          for k in probs],
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The median of each numeric column of a wide table, as :func:`exact_quantiles` gives it; None without values.

    A first pass counts the values of narrow ranges and finds those around the
    median. In the second, values beyond them count as equal to their bounds, which
    leaves the median as it is, so that few distinct values are shuffled and ordered.
    """
    if not columns:
        return {}
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"_c{i}") for i, c in enumerate(columns)])
    ranges = clean.mapInArrow(_range_counts, "i int, _range long, _c long, _least double, _most double").groupBy("i", "_range").agg(
        F.sum("_c").alias("_c"), F.min("_least").alias("_least"), F.max("_most").alias("_most"))
    middle = (F.sum("_c").over(Window.partitionBy("i")) - 1) / 2
    upto = F.sum("_c").over(Window.partitionBy("i").orderBy("_range"))
    around = ranges.withColumns({"_middle": middle, "_upto": upto}).where(
        (F.col("_upto") > F.floor("_middle")) & (F.col("_upto") - F.col("_c") <= F.ceil("_middle")))
    bounds = {r["i"]: (r["least"], r["most"]) for r in around.groupBy("i").agg(F.min("_least").alias("least"), F.max("_most").alias("most")).collect()}
    counts = clean.mapInArrow(_clipped_counts(bounds), "i int, _v double, _c long").groupBy("i", "_v").agg(F.sum("_c").alias("_c"))
    medians = {r["i"]: r["median"] for r in _quantiles_of_counts(counts, ["i"], {"median": 0.5}).collect()}
    return {c: medians.get(i) for i, c in enumerate(columns)}


def _values(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return batch.column(i).drop_null().to_numpy(zero_copy_only=False) + 0.0  # makes -0.0 equal to 0.0 in its bits too


def _range_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each column of a batch its ranges, numbered in the order of their values: values in it, the least and the greatest."""
    for batch in batches:
        for i in range(batch.num_columns):
            x = np.sort(_values(batch, i))
            bits = x.view(np.int64)
            number = np.where(bits < 0, np.iinfo(np.int64).min - bits, bits) >> _RANGE_BITS
            found, first, count = np.unique(number, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"i": np.full(len(found), i, np.int32), "_range": found, "_c": count,
                                              "_least": x[first], "_most": x[first + count - 1]})


def _clipped_counts(bounds: Mapping[int, tuple[float, float]]):
    """How often each value occurs in each column of a batch, once values beyond the column's bounds are moved to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (least, most) in bounds.items():
                found, count = np.unique(np.clip(_values(batch, i), least, most), return_counts=True)
                yield pa.RecordBatch.from_pydict({"i": np.full(len(found), i, np.int32), "_v": found, "_c": count})
    return run
