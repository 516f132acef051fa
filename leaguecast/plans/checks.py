"""Generic data checks on stored tables and on team-round rows.

Each check is one or two aggregations over the whole table; none sorts or
collects a whole column in one task. Text checks run over every STRING
column of the table they are given, so they follow the schema.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguecast.functions.columns import combine_single_rows, long_form, nan_to_null
from leaguecast.operators.comoments import pairwise_pearson
from leaguecast.operators.ordered import exact_quantiles
from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import splits as SP
from leaguecast.sources import tables

# Spellings of "missing" recognised in text, after trimming and lower-casing.
MISSING_SPELLINGS = ("", "null", "none", "n/a", "nan")
DUPLICATE_LIMIT = 0.05
SPARSE_LIMIT = 0.3
PRUNE_CORRELATION = 0.85
PAIR_CORRELATION = 0.9
OUTLIER_BINS = 10
OUTLIER_TOP = 20
POWER_BINS = 10
# Text made only of symbols: no letter and no digit of any script.
LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{N}]"
# A decimal number, optionally signed, with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The sixteen per-round table columns of cumulative_rates.
CUMULATIVE_FEATURES = (
    "current_position", "current_points", "matches_played", "wins", "draws", "losses", "goals_for",
    "goals_against", "goal_difference", "points_per_game", "win_rate", "draw_rate", "loss_rate",
    "goals_per_game", "goals_conceded_per_game", "goal_diff_per_game",
)


# The whole-number features; the per-match rates follow from them.
WHOLE_FEATURES = ("current_position", "current_points", "matches_played", "wins", "draws", "losses", "goals_for",
                  "goals_against", "goal_difference")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def _null_or_nan(c: str, dtype) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


# ---------------------------------------------------------------- text columns

def mixed_nulls(df: DataFrame) -> DataFrame:
    """Per STRING column and spelling of missing found: count and share of all rows."""
    cols = string_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    cells = []
    for i, c in enumerate(cols):
        norm = F.lower(F.trim(F.col(c)))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_{i}_null"))
        cells.append((c, "NULL", f"_{i}_null"))
        for j, s in enumerate(MISSING_SPELLINGS):
            aggs.append(F.count_if(norm == s).alias(f"_{i}_{j}"))
            cells.append((c, "empty" if s == "" else s, f"_{i}_{j}"))
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("spelling"),
                               F.col(k).alias("count")) for c, s, k in cells])
    return (wide.select("_rows", F.inline(items)).filter(F.col("count") > 0)
            .select("column_name", "spelling", "count", (F.col("count") / F.col("_rows")).alias("share")))


def special_characters(df: DataFrame) -> DataFrame:
    """Per STRING column: non-null values, values made only of symbols, and their share."""
    cols = string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        t = F.trim(F.col(c))
        aggs += [F.count(F.col(c)).alias(f"_n{i}"),
                 F.count_if((t != "") & ~t.rlike(LETTER_OR_DIGIT)).alias(f"_s{i}")]
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"),
                               F.col(f"_s{i}").alias("symbol_only")) for i, c in enumerate(cols)])
    return wide.select(F.inline(items)).withColumn(
        "symbol_share", F.try_divide(F.col("symbol_only"), F.col("non_null")).cast("double"))


def mixed_types(df: DataFrame) -> DataFrame:
    """Per STRING column: values that read as decimal numbers, the rest, and the numeric share."""
    cols = string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        num = F.trim(F.col(c)).rlike(NUMBER_PATTERN)
        aggs += [F.count_if(F.col(c).isNotNull() & num).alias(f"_n{i}"),
                 F.count_if(F.col(c).isNotNull() & ~num).alias(f"_o{i}")]
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("numeric"),
                               F.col(f"_o{i}").alias("other")) for i, c in enumerate(cols)])
    return wide.select(F.inline(items)).withColumn(
        "numeric_share", F.try_divide(F.col("numeric"), F.col("numeric") + F.col("other")).cast("double"))


def string_length_outliers(df: DataFrame) -> DataFrame:
    """Per STRING column: exact length quartiles, Tukey fences and values outside them."""
    lengths = long_form(df, string_columns(df)).select(
        "column_name", F.char_length("value").alias("len")).filter(F.col("len").isNotNull())
    q = exact_quantiles(lengths, ["column_name"], "len", {"q1": 0.25, "q3": 0.75})
    fences = q.select("column_name", "q1", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    # One row per STRING column: the fence table is as small as the schema.
    counted = lengths.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("len") < F.col("lower")) | (F.col("len") > F.col("upper"))).alias("outliers"))
    return fences.join(counted, "column_name").select("column_name", "q1", "q3", "lower", "upper", "outliers")


def string_variants(match_results: DataFrame) -> DataFrame:
    """Team names of a league that collapse to one form once case, spaces and punctuation go."""
    names = match_results.select("league", F.inline(F.array(
        F.struct(F.col("home_team").alias("name")), F.struct(F.col("away_team").alias("name")))))
    names = names.filter(F.col("name").isNotNull()).withColumn(
        "form", F.regexp_replace(F.lower("name"), NOT_LETTER_OR_DIGIT, ""))
    # Exact spellings are reduced first, so a popular name never travels more than once per task.
    per_spelling = names.groupBy("league", "form", "name").agg(F.count(F.lit(1)).alias("_c"))
    grouped = per_spelling.groupBy("league", "form").agg(
        F.sort_array(F.collect_list("name")).alias("spellings"), F.sum("_c").alias("occurrences"))
    return grouped.filter(F.size("spellings") >= 2).select("league", "form", "spellings", "occurrences")


# ---------------------------------------------------------------- whole tables

def duplicate_rows(named: dict[str, DataFrame], limit: float = DUPLICATE_LIMIT) -> DataFrame:
    """Per table: rows, rows beyond the first copy of each distinct row, their share and the verdict.

    Grouping on all columns is partially aggregated in every task, so even a
    row repeated across a third of the table reaches the shuffle once per task.
    """
    out = None
    for name, df in named.items():
        per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        one = per.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct")).select(
            F.lit(name).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"))
        out = one if out is None else out.unionByName(one)
    share = F.try_divide(F.col("duplicate_rows"), F.col("rows")).cast("double")
    return out.select("table_name", "rows", "duplicate_rows", share.alias("duplicate_share"),
                      (F.coalesce(share, F.lit(0.0)) <= limit).alias("passed"))


def feature_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type and null count (NaN as null), beside table-wide size figures."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct("season").alias("distinct_seasons"),
                    *[F.count_if(_null_or_nan(f.name, f.dataType)).alias(f"_n{i}") for i, f in enumerate(fields)])
    teams = df.select(F.inline(F.array(F.struct(F.col("home_team").alias("t")),
                                       F.struct(F.col("away_team").alias("t"))))).agg(
        F.count_distinct("t").alias("distinct_teams"))
    one = combine_single_rows(counts, teams)
    items = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(fields)])
    return one.select(F.inline(items), "row_count", F.lit(len(fields)).alias("column_count"),
                      "distinct_seasons", "distinct_teams")


def prune_sparse(df: DataFrame, limit: float = SPARSE_LIMIT) -> DataFrame:
    """Per DOUBLE column: nulls (NaN as null), their share, and whether it is over the limit."""
    cols = double_columns(df)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    share = F.try_divide(F.col("null_count"), F.col("_rows")).cast("double")
    return wide.select("_rows", F.inline(items)).select(
        "column_name", "null_count", share.alias("null_share"), (F.coalesce(share, F.lit(0.0)) > limit).alias("dropped"))


def prune_correlated(df: DataFrame, columns: list[str] | None = None, threshold: float = PRUNE_CORRELATION) -> DataFrame:
    """Each candidate column in table order: dropped when an earlier column (dropped
    or not) has |r| above the threshold with it; ``first_partner`` is the earliest."""
    cols = columns or double_columns(df)
    pairs = pairwise_pearson(df, cols)
    hits = pairs.filter(F.abs("r") > threshold).groupBy("j").agg(F.min("i").alias("_i"))
    names = F.array(*[F.lit(c) for c in cols])
    spark = df.sparkSession
    cands = spark.range(len(cols)).select(F.col("id").cast("int").alias("j"))
    # The candidate list is as small as the schema, so the join is planned as a broadcast.
    joined = cands.join(F.broadcast(hits), "j", "left")
    return joined.select(
        F.get(names, F.col("j")).alias("column_name"), (F.col("j") + 1).cast("int").alias("position"),
        F.col("_i").isNotNull().alias("dropped"), F.get(names, F.col("_i")).alias("first_partner"))


def correlated_pairs(df: DataFrame, columns: list[str] | None = None, threshold: float = PAIR_CORRELATION) -> DataFrame:
    """Column pairs (earlier first, in table order) with |r| above the threshold."""
    cols = columns or double_columns(df)
    return pairwise_pearson(df, cols).filter(F.abs("r") > threshold).select("column_a", "column_b", "r")


def constant_columns(df: DataFrame, by: str = "season") -> DataFrame:
    """Per season, the columns with at most one distinct non-null value (NaN as null).

    One distinct value means min equals max, so a per-season min, max and
    count answer it without any distinct aggregation.
    """
    fields = [f for f in df.schema.fields]
    def val(f):
        return nan_to_null(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.count(val(f)).alias(f"_c{i}"), F.min(val(f)).alias(f"_lo{i}"), F.max(val(f)).alias(f"_hi{i}")]
    wide = df.groupBy(F.col(by).alias("_by")).agg(*aggs)
    items = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"),
        F.when(F.col(f"_c{i}") == 0, F.lit(0)).when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.lit(1))
        .otherwise(F.lit(2)).cast("long").alias("distinct_values")) for i, f in enumerate(fields)])
    return (wide.select(F.col("_by").alias(by), F.inline(items))
            .filter(F.col("distinct_values") <= 1))


def outlier_rows(df: DataFrame, bins: int = OUTLIER_BINS, top: int = OUTLIER_TOP) -> DataFrame:
    """The ``top`` rows with the highest histogram outlier score (Goldstein and Dengel 2012).

    The per-column ranges and bin counts are a fitted model of at most
    columns × bins numbers; they are gathered once and become literals in one
    narrow scoring pass, whose top rows are a distributed top-k.
    """
    cols = double_columns(df)
    ranges = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.min(nan_to_null(c)).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(nan_to_null(c)).alias(f"_hi{i}") for i, c in enumerate(cols)]).first()
    n_rows = ranges["_rows"]

    def bin_of(i, c):
        lo, hi = ranges[f"_lo{i}"], ranges[f"_hi{i}"]
        if lo is None or hi is None or lo == hi:
            return None
        x = nan_to_null(c)
        # least() skips nulls, so a missing value must stay outside every bin explicitly.
        return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * bins),
                                             F.lit(bins - 1))).cast("int")

    binned = {i: bin_of(i, c) for i, c in enumerate(cols)}
    live = [i for i, b in binned.items() if b is not None]
    if not live or not n_rows:
        schema = "place int, match_id bigint, score double"
        return df.sparkSession.createDataFrame([], schema)
    counts_row = df.agg(*[F.count_if(binned[i] == b).alias(f"_b{i}_{b}") for i in live for b in range(bins)]).first()
    score = F.lit(0.0)
    for i in live:
        # -ln(density) of each bin, looked up by the row's bin number.
        costs = F.array(*[F.lit(-math.log(counts_row[f"_b{i}_{b}"] / n_rows) if counts_row[f"_b{i}_{b}"] else 0.0)
                          for b in range(bins)])
        score = score + F.coalesce(F.get(costs, binned[i]), F.lit(0.0))
    scored = df.select("match_id", score.alias("score"))
    best = scored.orderBy(F.desc("score"), F.asc("match_id")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), F.asc("match_id"))).cast("int").alias("place"),
                       "match_id", "score")


# ---------------------------------------------------------------- splits and team-round rows

def stats_splits(match_stats: DataFrame) -> DataFrame:
    """match_stats rows with the split of their season, ranked over the stats' own seasons."""
    return SP.with_split(match_stats, SP.temporal_split(match_stats))


def median_impute(match_stats: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: the exact train median (0 when train has none) and the nulls it fills per split."""
    cols = columns or double_columns(match_stats)
    rows = stats_splits(match_stats)
    train = long_form(rows.filter(F.col("split") == "train"), cols, cast="double")
    med = exact_quantiles(train.withColumn("value", nan_to_null("value")), ["column_name"], "value", {"median": 0.5})
    nulls = rows.agg(*[F.count_if((F.col("split") == s) & (F.col(c).isNull() | F.isnan(c))).alias(f"_{s}_{i}")
                       for i, c in enumerate(cols) for s in SP.SPLITS])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               *[F.col(f"_{s}_{i}").alias(f"filled_{s}") for s in SP.SPLITS])
                      for i, c in enumerate(cols)])
    filled = nulls.select(F.inline(items))
    return filled.join(med, "column_name", "left").select(
        "column_name", F.coalesce(F.col("median"), F.lit(0.0)).alias("fill_value"),
        "filled_train", "filled_val", "filled_test")


def standardize(match_stats: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, over imputed train rows: mean, population std and the scale to divide by."""
    cols = columns or double_columns(match_stats)
    fills = median_impute(match_stats, cols).select("column_name", "fill_value")
    train = long_form(stats_splits(match_stats).filter(F.col("split") == "train"), cols, cast="double")
    # One fill value per column: the table is as small as the schema.
    filled = train.join(F.broadcast(fills), "column_name").select(
        "column_name", F.coalesce(nan_to_null("value"), F.col("fill_value")).alias("x"))
    moments = filled.groupBy("column_name").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return fills.join(moments, "column_name", "left").select(
        "column_name", "mean", "std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))


def unseen_categories(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Teams of a league's test-season matches that appear in none of its train-season matches."""
    sides = SP.with_split(results, splits).select("league", "split", "match_id", F.inline(F.array(
        F.struct(F.col("home_team").alias("team")), F.struct(F.col("away_team").alias("team")))))
    test = (sides.filter(F.col("split") == "test").select("league", "team", "match_id").distinct()
            .groupBy("league", "team").agg(F.count(F.lit(1)).alias("test_matches")))
    train = sides.filter(F.col("split") == "train").select("league", "team")
    return test.join(train, ["league", "team"], "left_anti")


def sample_overlap(rows: DataFrame, features=CUMULATIVE_FEATURES) -> DataFrame:
    """Share of test rows whose whole feature vector occurs among train rows, nulls equal.

    Both sides are reduced to distinct vectors before the semi join, so a
    vector shared by many rows is one key on each side and cannot skew it.
    """
    cols = list(features)
    test = rows.filter(F.col("split") == "test").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    train = rows.filter(F.col("split") == "train").select(*cols).distinct()
    cond = None
    for c in cols:
        e = test[c].eqNullSafe(train[c])
        cond = e if cond is None else cond & e
    hit = test.join(train, cond, "left_semi").agg(F.sum("_c").alias("overlapping"))
    total = test.agg(F.sum("_c").alias("test_rows"))
    one = combine_single_rows(total, hit)
    return one.select(F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                      F.coalesce("overlapping", F.lit(0)).cast("long").alias("overlapping"),
                      F.try_divide(F.col("overlapping"), F.col("test_rows")).cast("double").alias("overlap_share"))


def _counted_median(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the median of ``y`` per key, each row standing for ``_c`` equal labels."""
    part = Window.partitionBy(*keys)
    # Ordered by label only: rows of equal labels are counted together.
    run = rows.withColumns({"_n": F.sum("_c").over(part), "_upto": F.sum("_c").over(part.orderBy("y"))})
    low, high = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    return run.withColumn(name, (F.min(F.when(F.col("_upto") >= low, F.col("y"))).over(part)
                                 + F.min(F.when(F.col("_upto") >= high, F.col("y"))).over(part)) / 2).drop("_n", "_upto")


def power_scores(rows: DataFrame, features=CUMULATIVE_FEATURES, label: str = "target_final_points",
                 bins: int = POWER_BINS, by: tuple[str, ...] = ()) -> DataFrame:
    """Per feature (and ``by``): 1 − MAE of per-bin median labels / MAE of the overall median label.

    Labelled rows are counted per feature, bin and label in one shuffle;
    medians and errors follow from those counts, whose number depends on the
    bins and on the distinct labels, not on the rows.
    """
    key = [*by, "column_name"]
    labelled = rows.filter(F.col(label).isNotNull())
    long = long_form(labelled, list(features), keep=[*by, F.col(label).cast("double").alias("y")], cast="double").filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = long.groupBy(*key).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    # One range per feature: as small as the feature list.
    binned = long.join(F.broadcast(ranges), key).withColumn(
        "bin", F.when(width == 0, F.lit(0)).otherwise(
            F.least(F.floor(F.lit(float(bins)) * (F.col("value") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int"))
    counts = binned.groupBy(*key, "bin", "y").agg(F.count(F.lit(1)).alias("_c"))
    both = _counted_median(_counted_median(counts, key, "_base"), [*key, "bin"], "_median")
    scored = both.groupBy(*key).agg(F.sum(F.col("_c") * F.abs(F.col("y") - F.col("_median"))).alias("_bin_error"),
                                    F.sum(F.col("_c") * F.abs(F.col("y") - F.col("_base"))).alias("_base_error"))
    return scored.select(*key, F.when(F.col("_base_error") != 0, F.greatest(
        F.lit(0.0), 1 - F.col("_bin_error") / F.col("_base_error"))).alias("score"))


def predictive_power(rows: DataFrame, features=CUMULATIVE_FEATURES, label: str = "target_final_points",
                     bins: int = POWER_BINS) -> DataFrame:
    """The :func:`power_scores` of each feature over all rows, ranked."""
    return power_scores(rows, features, label, bins).withColumn("place", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("score"), F.asc("column_name"))).cast("int"))


def predictive_power_change(rows: DataFrame, features=CUMULATIVE_FEATURES, label: str = "target_final_points",
                            bins: int = POWER_BINS) -> DataFrame:
    """Per feature: its predictive power in each split, and how much weaker it is than in train.

    A feature without labelled values in a split has no score there.
    """
    scores = power_scores(rows, features, label, bins, by=("split",))
    wide = scores.groupBy("column_name").agg(*[
        F.max(F.when(F.col("split") == s, F.col("score"))).alias(f"{s}_score") for s in SP.SPLITS])
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "column_name string")
    return names.join(wide, "column_name", "left").select(
        "column_name", *[f"{s}_score" for s in SP.SPLITS],
        *[(F.col("train_score") - F.col(f"{s}_score")).alias(f"{s}_change") for s in ("val", "test")])


def conflicting_labels(rows: DataFrame, features=WHOLE_FEATURES, label: str = "target_final_points") -> DataFrame:
    """Feature vectors that occur with more than one label, with their rows and label range.

    Rows are counted per vector and label first, so a frequent vector moves one row per label.
    """
    per_label = rows.filter(F.col(label).isNotNull()).groupBy(*features, label).agg(F.count(F.lit(1)).alias("_c"))
    return per_label.groupBy(*features).agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_labels"), F.min(label).alias("min_label"),
        F.max(label).alias("max_label")).filter(F.col("n_labels") > 1)


# ---------------------------------------------------------------- jobs

def rates_and_targets(standings: DataFrame, targets: DataFrame) -> DataFrame:
    """Standing and per-match rates at every round, with the final targets of the team-season."""
    return standings.select(*FE.ROW_KEY, *FE.cumulative_columns()).join(targets, ["league", "season", "team"], "left")


def rates_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """cumulative_rates rows with the final targets of their team-season."""
    _, standings, comps = FE._inputs(spark, data_dir)
    return rates_and_targets(standings, FE.final_targets(standings, comps))


def team_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """cumulative_rates rows with final targets and the split of their season."""
    return SP.with_split(rates_with_targets(spark, data_dir), SP.splits_from_tables(spark, data_dir))


def mixed_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixed_nulls(tables.match_results(spark, data_dir))


def duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows({n: tables.read_table(spark, data_dir, n)
                           for n in ("match_results", "match_stats", "forecast_log")})


def special_characters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return special_characters(tables.match_results(spark, data_dir))


def mixed_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixed_types(tables.match_results(spark, data_dir))


def string_length_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_length_outliers(tables.match_results(spark, data_dir))


def string_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_variants(tables.match_results(spark, data_dir))


def feature_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_profile(tables.read_stored_columns(spark, data_dir, "match_stats"))


def prune_sparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune_sparse(tables.match_stats(spark, data_dir))


def prune_correlated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune_correlated(tables.match_stats(spark, data_dir))


def correlated_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_pairs(tables.match_stats(spark, data_dir))


def constant_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constant_columns(tables.match_stats(spark, data_dir))


def outlier_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_rows(tables.match_stats(spark, data_dir))


def median_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_impute(tables.match_stats(spark, data_dir))


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(tables.match_stats(spark, data_dir))


def unseen_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    results = R.clean_results_job(spark, data_dir)
    return unseen_categories(results, SP.temporal_split(results))


def sample_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_overlap(team_round_rows(spark, data_dir))


def predictive_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictive_power(team_round_rows(spark, data_dir))


def predictive_power_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictive_power_change(team_round_rows(spark, data_dir))


def conflicting_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_labels(rates_with_targets(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_RESULT_TEXT = [f.name for f in tables.MATCH_RESULTS.fields if isinstance(f.dataType, T.StringType)]
_STATS_DOUBLE = list(tables.STAT_COLUMNS)


def _text_long(table: str = "match_results") -> str:
    return "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM {table}" for c in _RESULT_TEXT)


# match_stats with NaN read as NULL.
_STATS_VIEW = "stats AS (SELECT * REPLACE ({}) FROM match_stats)".format(
    ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _STATS_DOUBLE))

MIXED_NULLS_SQL = f"""
WITH l AS ({_text_long()}),
c AS (SELECT column_name, CASE WHEN v IS NULL THEN 'NULL' WHEN lower(trim(v)) = '' THEN 'empty'
                               WHEN lower(trim(v)) IN ('null', 'none', 'n/a', 'nan') THEN lower(trim(v)) END AS spelling
      FROM l)
SELECT column_name, spelling, count(*) AS count, count(*) / (SELECT count(*) FROM match_results) AS share
FROM c WHERE spelling IS NOT NULL GROUP BY ALL
"""

SPECIAL_CHARACTERS_SQL = f"""
WITH l AS ({_text_long()})
SELECT column_name, count(v) AS non_null,
       count_if(trim(v) <> '' AND NOT regexp_matches(trim(v), '[\\p{{L}}\\p{{N}}]')) AS symbol_only,
       CASE WHEN count(v) > 0 THEN count_if(trim(v) <> '' AND NOT regexp_matches(trim(v), '[\\p{{L}}\\p{{N}}]'))
            / count(v) END AS symbol_share
FROM l GROUP BY column_name
"""

MIXED_TYPES_SQL = f"""
WITH l AS ({_text_long()}),
c AS (SELECT column_name, v, regexp_full_match(trim(v), '{NUMBER_PATTERN}') AS num FROM l WHERE v IS NOT NULL)
SELECT x.column_name, coalesce(count_if(num), 0) AS numeric, coalesce(count_if(NOT num), 0) AS other,
       CASE WHEN count(v) > 0 THEN count_if(num) / count(v) END AS numeric_share
FROM (SELECT DISTINCT column_name FROM l) x LEFT JOIN c USING (column_name) GROUP BY x.column_name
"""

STRING_LENGTH_OUTLIERS_SQL = f"""
WITH l AS (SELECT column_name, length(v) AS len FROM ({_text_long()}) WHERE v IS NOT NULL),
q AS (SELECT column_name, quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.75) AS q3 FROM l GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, f.q1, f.q3, f.lower, f.upper, count_if(l.len < f.lower OR l.len > f.upper) AS outliers
FROM f JOIN l USING (column_name) GROUP BY ALL
"""

STRING_VARIANTS_SQL = """
WITH n AS (SELECT league, home_team AS name FROM match_results UNION ALL SELECT league, away_team FROM match_results),
f AS (SELECT league, name, regexp_replace(lower(name), '[^\\p{L}\\p{N}]', '', 'g') AS form FROM n WHERE name IS NOT NULL)
SELECT league, form, list_sort(list(DISTINCT name)) AS spellings, count(*) AS occurrences
FROM f GROUP BY league, form HAVING count(DISTINCT name) >= 2
"""

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))) / count(*) AS duplicate_share,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))) / count(*) <= 0.05 AS passed
FROM {t}""" for t in ("match_results", "match_stats", "forecast_log"))

FEATURE_PROFILE_SQL = f"""
WITH {_STATS_VIEW},
t AS (SELECT count(*) AS row_count, count(DISTINCT season) AS distinct_seasons,
             (SELECT count(DISTINCT n) FROM (SELECT home_team AS n FROM match_stats UNION ALL
                                             SELECT away_team FROM match_stats)) AS distinct_teams FROM match_stats),
c AS ({" UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count_if({f.name} IS NULL) AS null_count FROM stats" for f in tables.MATCH_STATS.fields)})
SELECT c.column_name, c.data_type, c.null_count, t.row_count, {len(tables.MATCH_STATS.fields)} AS column_count,
       t.distinct_seasons, t.distinct_teams
FROM c, t
"""

PRUNE_SPARSE_SQL = f"""
WITH {_STATS_VIEW}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count, count_if({c} IS NULL) / count(*) AS null_share, "
    f"count_if({c} IS NULL) / count(*) > 0.3 AS dropped FROM stats" for c in _STATS_DOUBLE)}
"""

_PAIRS_SQL = f"""WITH {_STATS_VIEW},
pairs AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {i + 1} AS pos_a, {j + 1} AS pos_b, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({b}, {a}) END AS r FROM stats"
    for i, a in enumerate(_STATS_DOUBLE) for j, b in enumerate(_STATS_DOUBLE) if i < j)})"""

CORRELATED_PAIRS_SQL = f"""
{_PAIRS_SQL}
SELECT column_a, column_b, r FROM pairs WHERE abs(r) > 0.9
"""

PRUNE_CORRELATED_SQL = f"""
{_PAIRS_SQL},
cands AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i + 1} AS position" for i, c in enumerate(_STATS_DOUBLE))}),
hit AS (SELECT pos_b, min(pos_a) AS pos_a FROM pairs WHERE abs(r) > 0.85 GROUP BY pos_b)
SELECT c.column_name, CAST(c.position AS INTEGER) AS position, h.pos_a IS NOT NULL AS dropped, p.column_name AS first_partner
FROM cands c LEFT JOIN hit h ON h.pos_b = c.position LEFT JOIN cands p ON p.position = h.pos_a
"""

CONSTANT_COLUMNS_SQL = f"""
WITH {_STATS_VIEW}
SELECT * FROM ({" UNION ALL ".join(
    f"SELECT season, '{f.name}' AS column_name, count(DISTINCT {f.name}) AS distinct_values FROM stats GROUP BY season"
    for f in tables.MATCH_STATS.fields)}) WHERE distinct_values <= 1
"""

_STATS_SPLITS = f"""{_STATS_VIEW},
ss AS (SELECT season, row_number() OVER (ORDER BY season) AS rk, count(*) OVER () AS n
       FROM (SELECT DISTINCT season FROM match_stats)),
sp AS (SELECT s.*, CASE WHEN ss.rk = ss.n THEN 'test' WHEN ss.rk = ss.n - 1 THEN 'val' ELSE 'train' END AS split
       FROM stats s JOIN ss USING (season))"""

MEDIAN_IMPUTE_SQL = f"""
WITH {_STATS_SPLITS}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(quantile_cont({c}, 0.5) FILTER (WHERE split = 'train'), 0.0) AS fill_value, "
    f"count_if(split = 'train' AND {c} IS NULL) AS filled_train, count_if(split = 'val' AND {c} IS NULL) AS filled_val, "
    f"count_if(split = 'test' AND {c} IS NULL) AS filled_test FROM sp" for c in _STATS_DOUBLE)}
"""

STANDARDIZE_SQL = f"""
WITH {_STATS_SPLITS},
fills AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(quantile_cont({c}, 0.5) FILTER (WHERE split = 'train'), 0.0) AS fill "
    f"FROM sp" for c in _STATS_DOUBLE)}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM sp WHERE split = 'train'" for c in _STATS_DOUBLE)})
SELECT f.column_name, avg(coalesce(l.v, f.fill)) AS mean, stddev_pop(coalesce(l.v, f.fill)) AS std,
       CASE WHEN stddev_pop(coalesce(l.v, f.fill)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.v, f.fill)) END AS scale
FROM fills f LEFT JOIN l USING (column_name) GROUP BY f.column_name
"""

OUTLIER_ROWS_SQL = f"""
WITH {_STATS_VIEW},
t AS (SELECT row_number() OVER () AS rid, * FROM stats),
l AS (UNPIVOT (SELECT rid, {", ".join(_STATS_DOUBLE)} FROM t) ON {", ".join(_STATS_DOUBLE)} INTO NAME c VALUE x),
r AS (SELECT c, min(x) AS lo, max(x) AS hi FROM l GROUP BY c),
b AS (SELECT l.rid, l.c, least(floor((l.x - r.lo) / (r.hi - r.lo) * 10), 9) AS bin FROM l JOIN r USING (c) WHERE r.hi > r.lo),
cnt AS (SELECT c, bin, count(*) AS n FROM b GROUP BY ALL),
s AS (SELECT b.rid, sum(-ln(cnt.n / (SELECT count(*) FROM match_stats))) AS score FROM b JOIN cnt USING (c, bin) GROUP BY b.rid),
o AS (SELECT t.match_id, coalesce(s.score, 0.0) AS score FROM t LEFT JOIN s USING (rid))
SELECT CAST(row_number() OVER (ORDER BY score DESC, match_id) AS INTEGER) AS place, match_id, score
FROM o ORDER BY score DESC, match_id LIMIT 20
"""

_CUM_FEATURES = list(CUMULATIVE_FEATURES)
_RATES_TARGETS = f"""rates AS ({FE.CUMULATIVE_RATES_SQL}),
targets AS ({FE.FINAL_TARGETS_SQL}),
rt AS (SELECT r.*, t.target_final_points, t.target_final_position
       FROM rates r LEFT JOIN targets t USING (league, season, team))"""

UNSEEN_CATEGORIES_SQL = f"""
WITH clean AS ({R.CLEAN_RESULTS_SQL}),
sp AS ({SP.TEMPORAL_SPLIT_SQL}),
sides AS (SELECT c.league, sp.split, c.match_id, c.home_team AS team FROM clean c JOIN sp USING (season)
          UNION ALL SELECT c.league, sp.split, c.match_id, c.away_team FROM clean c JOIN sp USING (season))
SELECT league, team, count(DISTINCT match_id) AS test_matches
FROM sides s WHERE split = 'test'
  AND NOT EXISTS (SELECT 1 FROM sides x WHERE x.split = 'train' AND x.league = s.league AND x.team = s.team)
GROUP BY league, team
"""

SAMPLE_OVERLAP_SQL = f"""
WITH {_RATES_TARGETS},
sp AS ({SP.TEMPORAL_SPLIT_SQL}),
rows AS (SELECT rt.*, sp.split FROM rt JOIN sp USING (season)),
test AS (SELECT * FROM rows WHERE split = 'test'),
hit AS (SELECT count(*) AS n FROM test t WHERE EXISTS (
  SELECT 1 FROM rows r WHERE r.split = 'train' AND {" AND ".join(f"r.{c} IS NOT DISTINCT FROM t.{c}" for c in _CUM_FEATURES)}))
SELECT (SELECT count(*) FROM test) AS test_rows, (SELECT n FROM hit) AS overlapping,
       CASE WHEN (SELECT count(*) FROM test) > 0 THEN (SELECT n FROM hit) / (SELECT count(*) FROM test) END AS overlap_share
"""

PREDICTIVE_POWER_SQL = f"""
WITH {_RATES_TARGETS},
l AS (UNPIVOT (SELECT CAST(target_final_points AS DOUBLE) AS y, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CUM_FEATURES)}
               FROM rt WHERE target_final_points IS NOT NULL)
      ON {", ".join(_CUM_FEATURES)} INTO NAME column_name VALUE x),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi, median(y) AS base FROM l GROUP BY column_name),
b AS (SELECT l.column_name, l.y, r.base,
             CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor(10.0::DOUBLE * (l.x - r.lo) / (r.hi - r.lo)), 9) END AS bin
      FROM l JOIN r USING (column_name)),
m AS (SELECT column_name, bin, median(y) AS bm FROM b GROUP BY ALL),
s AS (SELECT b.column_name, avg(abs(b.y - m.bm)) AS mae_bin, avg(abs(b.y - b.base)) AS mae_base
      FROM b JOIN m USING (column_name, bin) GROUP BY b.column_name),
o AS (SELECT column_name, CASE WHEN mae_base <> 0 THEN greatest(0.0, 1 - mae_bin / mae_base) END AS score FROM s)
SELECT column_name, score, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, column_name) AS INTEGER) AS place FROM o
"""

PREDICTIVE_POWER_CHANGE_SQL = f"""
WITH {_RATES_TARGETS},
sp AS ({SP.TEMPORAL_SPLIT_SQL}),
l AS (UNPIVOT (SELECT sp.split, CAST(target_final_points AS DOUBLE) AS y, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CUM_FEATURES)}
               FROM rt JOIN sp USING (season) WHERE target_final_points IS NOT NULL)
      ON {", ".join(_CUM_FEATURES)} INTO NAME column_name VALUE x),
r AS (SELECT split, column_name, min(x) AS lo, max(x) AS hi, median(y) AS base FROM l GROUP BY ALL),
b AS (SELECT l.split, l.column_name, l.y, r.base,
             CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor(10.0::DOUBLE * (l.x - r.lo) / (r.hi - r.lo)), 9) END AS bin
      FROM l JOIN r USING (split, column_name)),
m AS (SELECT split, column_name, bin, median(y) AS bm FROM b GROUP BY ALL),
s AS (SELECT b.split, b.column_name, avg(abs(b.y - m.bm)) AS mae_bin, avg(abs(b.y - b.base)) AS mae_base
      FROM b JOIN m USING (split, column_name, bin) GROUP BY ALL),
o AS (SELECT split, column_name, CASE WHEN mae_base <> 0 THEN greatest(0.0, 1 - mae_bin / mae_base) END AS score FROM s),
w AS (SELECT n.column_name, max(score) FILTER (split = 'train') AS train_score, max(score) FILTER (split = 'val') AS val_score,
             max(score) FILTER (split = 'test') AS test_score
      FROM (SELECT unnest({_CUM_FEATURES}) AS column_name) n LEFT JOIN o USING (column_name) GROUP BY n.column_name)
SELECT *, train_score - val_score AS val_change, train_score - test_score AS test_change FROM w
"""

CONFLICTING_LABELS_SQL = f"""
WITH {_RATES_TARGETS}
SELECT {", ".join(WHOLE_FEATURES)}, count(*) AS n_rows, count(DISTINCT target_final_points) AS n_labels,
       min(target_final_points) AS min_label, max(target_final_points) AS max_label
FROM rt WHERE target_final_points IS NOT NULL GROUP BY {", ".join(WHOLE_FEATURES)}
HAVING count(DISTINCT target_final_points) > 1
"""
