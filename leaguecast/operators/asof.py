"""Strict as-of attach: give each spine row the state of the latest earlier event.

Spark has no as-of join. Because every spine row and every event of one
entity share a window partition, the attach is a union plus one ordered
window, with no inequality join and no pairs: each spine row at time ``t``
takes ``last(state, ignorenulls)`` over the rows sorted by
``(time, kind, tie-breaks)`` where spine rows (kind 0) sort before events
(kind 1) of the same time. The state therefore comes from the latest event
with time strictly below ``t``, through gaps and repeated times alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KIND = "_asof_kind"


def attach_latest_before(
    spine: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    tie_breaks: Sequence[Column] = (),
) -> DataFrame:
    """Spine rows with ``state_col`` from the latest event of the same keys whose
    ``time_col`` is strictly smaller; null when there is none.

    ``events`` holds ``keys``, ``time_col``, the columns ``tie_breaks`` refer
    to, and a non-null struct ``state_col``. The result has exactly the
    spine's rows and columns plus ``state_col``.
    """
    state_type = events.schema[state_col].dataType
    spine_cols = spine.columns
    s = spine.withColumn(KIND, F.lit(0)).withColumn(state_col, F.lit(None).cast(state_type))
    e = events.withColumn(KIND, F.lit(1))
    both = s.unionByName(e, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy(F.col(time_col), F.col(KIND), *tie_breaks).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (both.withColumn(state_col, F.last(state_col, ignorenulls=True).over(order))
            .filter(F.col(KIND) == 0)
            .select(*spine_cols, state_col))
