"""Feature statistics of the training table: imputation, scaling, quantiles,
mutual information, simple forecast metrics, leakage audit and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators import statistics as st
from courtline.operators.positions import global_positions, holdout_by_position
from courtline.plans.training import (feature_version, TRAINING_COLUMNS, dated_split, labelled_odds_frame, split_training, to_long,
                                      training_table, training_wide)
from courtline.schema import MODEL_FEATURES
from courtline.session import store_dir
from courtline.sources.store import overwrite

KEY = ["game_id", "player_id"]
MI_CUTOFF = 0.10


def long_split(spark: SparkSession, root: str) -> DataFrame:
    """Long feature rows with the chronological split."""
    return to_long(split_training(spark, root), KEY + ["split", "pts"])


def imputed_long(spark: SparkSession, root: str) -> DataFrame:
    """Feature values with nulls replaced by the train-split mean of that feature."""
    long = long_split(spark, root)
    means = long.where(F.col("split") == "train").groupBy("feature").agg(F.avg("value").alias("_mean"))
    joined = long.join(F.broadcast(means), "feature", "left")
    return joined.withColumn("value", F.coalesce("value", "_mean")).drop("_mean")


def impute_feature_means(spark: SparkSession, root: str) -> DataFrame:
    return imputed_long(spark, root).select("game_id", "player_id", "feature", "value")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores with train-split means and population deviations (x - mean where the deviation is 0)."""
    long = imputed_long(spark, root)
    stats = long.where(F.col("split") == "train").groupBy("feature").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    joined = long.join(F.broadcast(stats), "feature", "left")
    centred = F.col("value") - F.col("_mean")
    z = F.when(F.col("_sd") == 0, centred).otherwise(centred / F.col("_sd"))
    return joined.select("game_id", "player_id", "feature", z.alias("value"))


def feature_mi_scores(rows: DataFrame, y: str, features: list[str] = MODEL_FEATURES, target_bins: bool = True,
                      exact: bool = True) -> DataFrame:
    """Binned mutual information of each of ``features`` with the column ``y`` of the same rows.

    With ``target_bins`` the target is cut into deciles like the features, otherwise its values are
    the bins.  The target's bin stays with its row, so only counts of bins move between tasks.
    """
    edges_of = st.exact_quantile_edges if exact else st.approx_quantile_edges
    target = F.col(y).cast("int")
    if target_bins:
        t = rows.select(F.lit("target").alias("feature"), F.col(y).cast("double").alias("value"))
        edges = [r["edge"] for r in edges_of(t).orderBy("k").collect()]
        target = sum((F.when(F.col(y) > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    feats = to_long(rows.withColumn("_ybin", target), ["_ybin"], features).where(F.col("value").isNotNull())
    return st.mutual_information(st.binned(feats, edges_of(feats)), y="_ybin")


def feature_mutual_information(spark: SparkSession, root: str, cutoff: float = MI_CUTOFF,
                               exact: bool = True) -> DataFrame:
    """MI of each training feature with points on the train split; ``kept`` above the cut-off."""
    train = dated_split(spark, root).where(F.col("split") == "train")
    mi = feature_mi_scores(train, "pts", exact=exact)
    return mi.select("feature", "mi", (F.col("mi") > cutoff).alias("kept"))


_SELECTED: dict = {}


def selected_features(spark: SparkSession, root: str, cutoff: float = MI_CUTOFF) -> list[str]:
    """Names of the features kept by mutual information, in model order (computed once for each state of the feeds)."""
    key = (spark.sparkContext.applicationId, root, feature_version(spark, root), cutoff)
    if key not in _SELECTED:
        mi = feature_mutual_information(spark, root, cutoff)
        kept = {r[0] for r in mi.where("kept").select("feature").collect()}
        _SELECTED[key] = [f for f in MODEL_FEATURES if f in kept]
    return _SELECTED[key]


def feature_quantile_bins(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile edges of every feature over all training rows, in one pass."""
    long = to_long(training_wide(spark, root), KEY)
    edges = st.approx_quantile_edges(long, accuracy=accuracy)
    return edges.select("feature", F.col("k").cast("int").alias("decile"), "edge")


_CLASSIFIER_ROWS: dict = {}


def classifier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled quotes joined to their game's training row (wide), label ``over``.

    Both the quotes and the joined rows are written once for each state of the feeds.  A quote is of
    its game's day, so training rows of days without quotes are left out before the join.
    """
    version = feature_version(spark, root)
    key = (spark.sparkContext.applicationId, root, version)
    path = f"{store_dir(spark, root)}/quote_features-{version}"
    if key not in _CLASSIFIER_ROWS:
        overwrite(labelled_odds_frame(spark, root), f"{path}-labels")
        labelled = spark.read.parquet(f"{path}-labels")
        days = F.broadcast(labelled.select(F.col("quote_day").alias("game_date")).distinct())
        wide = training_wide(spark, root).drop("pts").join(days, "game_date", "left_semi")
        overwrite(labelled.join(wide, KEY), path)
        _CLASSIFIER_ROWS[key] = path
    return spark.read.parquet(path)


def top_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` features with the highest MI against the Over label (ties to the smaller name)."""
    mi = feature_mi_scores(classifier_rows(spark, root), "over", target_bins=False)
    ranked = mi.orderBy(F.desc("mi"), F.asc("feature")).limit(k)
    w = Window.orderBy(F.desc("mi"), F.asc("feature"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mi")


def top_feature_names(spark: SparkSession, root: str, k: int = 15) -> list[str]:
    return [r["feature"] for r in top_features(spark, root, k).orderBy("rank").collect()]


def forecast_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows, mean squared error and R squared (null when the label has no variance)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) - F.col(prediction)) ** 2).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select("rows", "mse", r2.alias("r2"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The three-game average as a points forecast, scored on the test split."""
    test = split_training(spark, root).where(F.col("split") == "test")
    return forecast_metrics(test, "pts", "pts_three_gm_avg")


def leakage_report(labelled: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Date overlap, shared keys and Over-rate drift of a time split of labelled quotes.

    Reports only; it never fails the run.
    """
    labelled = labelled.persist()
    n = labelled.count()
    split = holdout_by_position(global_positions(labelled, ["quote_day", "name_key"]), n, train_share)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    train_days = train.select("quote_day").distinct()
    overlap = test.join(train_days, "quote_day", "left_semi").agg(F.count(F.lit(1)).alias("overlap_rows"))
    shared = (train.select("name_key", "quote_day").intersect(test.select("name_key", "quote_day"))
              .agg(F.count(F.lit(1)).alias("shared_rows")))
    tr = train.agg(F.max("quote_day").alias("last_train_date"), F.avg("over").alias("train_over_rate"))
    te = test.agg(F.min("quote_day").alias("first_test_date"), F.avg("over").alias("test_over_rate"))
    out = tr.crossJoin(te).crossJoin(overlap).crossJoin(shared)
    return out.select(
        "last_train_date", "first_test_date", "overlap_rows", "shared_rows", "train_over_rate",
        "test_over_rate",
        F.coalesce(F.abs(F.col("train_over_rate") - F.col("test_over_rate")) > 0.1, F.lit(False)).alias("drift_flag"))


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    return leakage_report(labelled_odds_frame(spark, root))


def training_set_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the training table as gzipped CSV files with a header (replacing an earlier export) and read it back."""
    path = path or f"{store_dir(spark, root)}/training_set_csv"
    table = training_table(spark, root)
    table.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").option("compression", "gzip").csv(path)
    schema = ", ".join(f"{c} {t}" for c, t in table.dtypes)
    return spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd").schema(schema).csv(path).select(
        *TRAINING_COLUMNS)
