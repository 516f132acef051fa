"""Model-ready train, validation and test splits from the feature table.

Preparation runs in this order, as one fit and one transform:

1. rows from round 10 on; features are every column except the panel keys,
   the two targets and identifier-like names (``*_id``, ``id_*``);
2. keep the first row per panel key;
3. drop features more than 30% null;
4. drop a feature when an earlier one (in table order, dropped or not) has
   |r| above 0.85 with it;
5. split seasons by time (last test, previous val, earlier train);
6. fill nulls with the train median (0 when train has no value);
7. centre and scale by the train mean and population standard deviation
   (a constant column is only centred).

Steps 3 and 4 see every split, as the statistics fitted before a split
would; steps 6 and 7 are fitted on train rows only. The fitted state is a
handful of numbers per feature, so it lives on the driver and the transform
is a single projection with literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import long_form, nan_to_null
from leaguecast.operators.comoments import pairwise_pearson
from leaguecast.operators.ordered import exact_medians
from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import splits as SP
from leaguecast.session import cut_lineage

KEY = ["league", "season", "team", "gameweek"]
TARGET = "target_final_points"
TARGETS = ("target_final_points", "target_final_position")
MIN_GAMEWEEK = 10
MAX_MISSING = 0.3
MAX_CORRELATION = 0.85


def candidate_features(df: DataFrame) -> list[str]:
    """Numeric columns other than keys, targets and identifier-like names, in table order."""
    out = []
    for f in df.schema.fields:
        n = f.name
        if n in KEY or n in TARGETS or n in ("split", "player_id") or n.endswith("_id") or n.startswith("id_"):
            continue
        if f.dataType.typeName() in ("double", "integer", "long", "float", "short"):
            out.append(n)
    return out


def first_per_key(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per panel key (and ``player_id`` when present); the first by ``order_col``
    and then by every remaining column, so only equal rows can tie."""
    key = KEY + (["player_id"] if "player_id" in df.columns else [])
    rest = [c for c in df.columns if c not in key]
    order = [F.col(c).asc_nulls_last() for c in ([order_col] if order_col else []) + rest]
    return df.withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).filter(
        "_rn = 1").drop("_rn")


@dataclass
class Preparation:
    """Fitted preparation: kept features in order, and per-feature fill, centre and scale."""

    features: list[str]
    sparse: list[str] = field(default_factory=list)
    correlated: dict[str, str] = field(default_factory=dict)
    fill: dict[str, float] = field(default_factory=dict)
    mean: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    def transform(self, rows: DataFrame, missing: str = "raise") -> DataFrame:
        """Keys, split (when present), the scaled kept features and the target.

        Extra columns are ignored. A kept feature missing from ``rows``
        raises, or with ``missing='zero'`` enters as 0 before scaling.
        """
        cols = []
        for c in self.features:
            if c in rows.columns:
                x = nan_to_null(F.col(c).cast("double"))
            elif missing == "zero":
                x = F.lit(0.0)
            else:
                raise ValueError(f"feature {c!r} is missing from the rows to transform")
            filled = F.coalesce(x, F.lit(self.fill[c]))
            cols.append(((filled - F.lit(self.mean[c])) / F.lit(self.scale[c])).alias(c))
        keep = [k for k in KEY + ["split", TARGET] if k in rows.columns]
        return rows.select(*keep, *cols)

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per candidate feature: whether it is kept, why not, and its fitted numbers."""
        rows = []
        for c in self.features:
            rows.append((c, True, None, None, self.fill[c], self.mean[c], self.scale[c]))
        for c in self.sparse:
            rows.append((c, False, "sparse", None, None, None, None))
        for c, p in self.correlated.items():
            rows.append((c, False, "correlated", p, None, None, None))
        return spark.createDataFrame(rows, "feature string, kept boolean, reason string, partner string, "
                                           "fill_value double, mean double, scale double")


def training_rows(features: DataFrame, splits: DataFrame, min_gameweek: int = MIN_GAMEWEEK) -> DataFrame:
    """Rows from ``min_gameweek`` on, one per key, with the split of their season."""
    rows = first_per_key(features.filter(F.col("gameweek") >= min_gameweek))
    return SP.with_split(rows, splits)


def fit_preparation(rows: DataFrame, max_missing: float = MAX_MISSING,
                    max_correlation: float = MAX_CORRELATION) -> Preparation:
    """Fit pruning, imputation and scaling on ``rows`` (with a ``split`` column)."""
    cands = candidate_features(rows)
    nulls = rows.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(nan_to_null(F.col(c).cast("double")).isNull()).alias(c) for c in cands]).first()
    total = nulls["_n"] or 0
    sparse = [c for c in cands if total and nulls[c] / total > max_missing]
    dense = [c for c in cands if c not in sparse]

    correlated: dict[str, str] = {}
    if len(dense) > 1:
        hits = (pairwise_pearson(rows, dense).filter(F.abs("r") > max_correlation)
                .groupBy("j").agg(F.min("i").alias("i")).collect())
        correlated = {dense[h["j"]]: dense[h["i"]] for h in hits}
    kept = [c for c in dense if c not in correlated]

    train = rows.filter(F.col("split") == "train")
    med = exact_medians(train, kept)
    fill = {c: float(med[c] if med[c] is not None else 0.0) for c in kept}
    filled = {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(fill[c])) for c in kept}
    moments = train.agg(*[F.avg(filled[c]).alias(f"m_{i}") for i, c in enumerate(kept)],
                        *[F.stddev_pop(filled[c]).alias(f"s_{i}") for i, c in enumerate(kept)]).first()
    mean = {c: float(moments[f"m_{i}"] or 0.0) for i, c in enumerate(kept)}
    scale = {c: (float(moments[f"s_{i}"]) if moments[f"s_{i}"] else 1.0) for i, c in enumerate(kept)}
    return Preparation(kept, sparse, correlated, fill, mean, scale)


def prepare_training_splits(features: DataFrame, splits: DataFrame) -> tuple[DataFrame, Preparation]:
    """(prepared rows, fitted preparation) from a feature table and a season split.

    The selected rows are stored in the checkpoint folder once, so the
    several fitting passes do not re-run the feature plan.
    """
    rows = cut_lineage(training_rows(features, splits))
    prep = fit_preparation(rows)
    return prep.transform(rows), prep


def split_summary_by_round(prepared: DataFrame) -> DataFrame:
    """Rows per split and round."""
    return prepared.groupBy("split", "gameweek").agg(F.count(F.lit(1)).alias("rows"))


def scaling_audit(prepared: DataFrame, features: list[str]) -> DataFrame:
    """Per split and feature: nulls left, mean and population std after scaling."""
    long = long_form(prepared, features, keep=["split"], cast="double")
    return long.groupBy("split", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"))


# ---------------------------------------------------------------- jobs

def prepared_from_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Preparation]:
    """Prepared splits of the full feature table built from ``data_dir``."""
    features = FE.build_feature_table_job(spark, data_dir)
    return prepare_training_splits(features, SP.splits_from_tables(spark, data_dir))


def prepare_training_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: keys, split, pruned, imputed and standardised features, and the target."""
    return prepared_from_tables(spark, data_dir)[0]


def preparation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate feature: kept or dropped, why, its correlated partner, and the
    fitted fill, centre and scale of kept ones."""
    return prepared_from_tables(spark, data_dir)[1].report(spark)


def pace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings rows from round 10 with the pace projection, the final points and the split."""
    _, standings, comps = FE._inputs(spark, data_dir)
    pace = R.with_rules(standings, comps).select(*KEY, *FE.pace_columns())
    targets = FE.final_targets(standings, comps)
    rows = pace.filter(F.col("gameweek") >= MIN_GAMEWEEK).join(targets, ["league", "season", "team"], "left")
    return SP.with_split(rows, SP.splits_from_tables(spark, data_dir))

