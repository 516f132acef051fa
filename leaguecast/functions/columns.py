"""Small column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num, den) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(F.col(num) if isinstance(num, str) else num,
                                   F.col(den) if isinstance(den, str) else den).cast("double"), F.lit(0.0))


def safe_div(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(F.col(num) if isinstance(num, str) else num,
                        F.col(den) if isinstance(den, str) else den).cast("double")


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so every 'missing' spelling of a double is one value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def goal_outcome(gf: Column, ga: Column, win: str = "W", draw: str = "D", loss: str = "L") -> Column:
    """Outcome letter from goals; null when either side is null."""
    return (F.when(gf > ga, F.lit(win))
            .when(gf == ga, F.lit(draw))
            .when(gf < ga, F.lit(loss)))


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from centred co-moments; null for zero variance instead of an error."""
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null with under two rows or zero variance."""
    r = pearson_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))
    return F.when(F.regr_count(y, x) >= 2, r)


def long_form(df, columns, keep=(), name: str = "column_name", value: str = "value", cast: str | None = None):
    """One row per input row and listed column: ``keep`` columns, the column
    name and its value (cast to ``cast`` when given), in one narrow projection."""
    items = F.array(*[
        F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value)) for c in columns
    ])
    return df.select(*keep, F.inline(items))


def combine_single_rows(*frames):
    """Put several one-row aggregates side by side as one row.

    Each frame has one row and its own columns; the rows are unioned with the
    other frames' columns as nulls and folded with ``max``, which avoids a
    Cartesian join while staying lazy.
    """
    first, *rest = frames
    merged = first
    for f in rest:
        merged = merged.unionByName(f, allowMissingColumns=True)
    names = []
    for f in frames:
        names += [c for c in f.columns if c not in names]
    return merged.agg(*[F.max(c).alias(c) for c in names])
