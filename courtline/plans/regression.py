"""Points models: least squares, ridge, boosted trees, the stacked blend, and daily point forecasts.

Linear models are solved from distributed sufficient statistics; boosted
trees grow from histograms (``operators/boosting.py``).  Fitted models are saved to the store as
one bundle per market and reloaded for scoring.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.boosting import BoostedTrees, Fit, Setting, fit_boosted_trees
from courtline.operators.linalg import combine, linear_prediction, solve, sufficient_statistics
from courtline.operators.positions import contiguous_folds
from courtline.plans.scoring import aligned_wide, slate_features
from courtline.plans.selection import forecast_metrics, selected_features
from courtline.plans.training import dated_split, feature_version, random_split, split_training
from courtline.schema import DEFAULT_RUN_DATE, MODEL_FEATURES
from courtline.session import store_dir
from courtline.sources.store import stored

KEY = ["game_id", "player_id"]
RIDGE_ALPHA = 1.0
BOOSTED_TREES = 1000
# The search compares settings by shorter fits: this many trees each.
SEARCH_DRAWS, SEARCH_TREES, SEARCH_FOLDS = 80, 50, 5
SEARCH_GRID = {
    "num_leaves": [31, 50, 75, 100, 150],
    "learning_rate": [0.005, 0.01, 0.05],
    "max_depth": [-1, 10, 15, 20],
    "min_child_samples": [10, 20, 30, 50],
    "subsample": [0.7, 0.8, 0.9, 1.0],
    "colsample": [0.7, 0.8, 0.9, 1.0],
    "reg_alpha": [0.0, 0.1, 0.5],
    "reg_lambda": [0.0, 0.1, 0.5],
}


def bundle_dir(spark: SparkSession, root: str, market: str = "points") -> str:
    return f"{store_dir(spark, root)}/models/{market}"


def train_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    wide = split_training(spark, root)
    return wide.where(F.col("split") == "train"), wide.where(F.col("split") == "test")


# ---------------------------------------------------------------- linear models

def fit_linear(train: DataFrame, features: list[str], ridge: float = 0.0) -> tuple[float, list[float]]:
    stats = sufficient_statistics(train, features, "pts")
    intercept, w = solve(stats["_all"], ridge)
    return intercept, [float(x) for x in w]


_LINEAR: dict = {}


def linear_fit(spark: SparkSession, root: str, ridge: float) -> tuple[list[str], float, list[float]]:
    """Selected features and the fitted intercept and weights (kept for each state of the feeds)."""
    key = (spark.sparkContext.applicationId, root, feature_version(spark, root), ridge)
    if key not in _LINEAR:
        features = selected_features(spark, root)
        train = dated_split(spark, root).where(F.col("split") == "train")
        _LINEAR[key] = (features, *fit_linear(train, features, ridge))
    return _LINEAR[key]


def linear_points_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares forecast (with intercept) on the selected features, on the test rows."""
    features, b, w = linear_fit(spark, root, 0.0)
    test = dated_split(spark, root).where(F.col("split") == "test")
    return test.select(*KEY, "pts", linear_prediction(features, b, w).alias("prediction"))


def ridge_points_model(spark: SparkSession, root: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge coefficients (penalty ``alpha``, intercept unpenalised) plus the intercept."""
    features, b, w = linear_fit(spark, root, alpha)
    rows = [(f, float(x)) for f, x in zip(features, w)] + [("intercept", float(b))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def ridge_cross_validation(spark: SparkSession, root: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """R squared of ridge per contiguous fold of the train split, their mean, and the test R squared.

    One pass computes per-fold statistics; each fold's model is the sum of
    the other folds' statistics, so five fits cost one aggregation.
    """
    features = selected_features(spark, root)
    train, test = train_test(spark, root)
    m = train.count()
    folded = contiguous_folds(train, m)
    stats = sufficient_statistics(folded, features, "pts", group="fold")
    folds = sorted(stats, key=int)
    pred = None
    for k in folds:
        b, w = solve(combine([stats[j] for j in folds if j != k]), alpha)
        expr = linear_prediction(features, b, w)
        pred = F.when(F.col("fold") == int(k), expr) if pred is None else pred.when(F.col("fold") == int(k), expr)
    scored = folded.withColumn("prediction", pred)
    per_fold = scored.groupBy("fold").agg(
        F.avg((F.col("pts") - F.col("prediction")) ** 2).alias("mse"),
        F.var_pop(F.col("pts").cast("double")).alias("v"))
    r2 = per_fold.select(F.col("fold").cast("string").alias("fold"),
                         F.when(F.col("v") > 0, 1 - F.col("mse") / F.col("v")).alias("r2"))
    mean = r2.agg(F.avg("r2").alias("r2")).select(F.lit("mean").alias("fold"), "r2")
    b, w = solve(combine([stats[j] for j in folds]), alpha)
    test_r2 = forecast_metrics(test.withColumn("prediction", linear_prediction(features, b, w)), "pts",
                               "prediction").select(F.lit("test").alias("fold"), "r2")
    return r2.unionByName(mean).unionByName(test_r2)


# ---------------------------------------------------------------- boosted trees

def feature_array(features: list[str] = MODEL_FEATURES) -> Column:
    """The features as one array column; nulls become 0 where trees read it."""
    return F.array(*[F.col(f).cast("double") for f in features])


def drawn_settings(draws: int = SEARCH_DRAWS, seed: int = 42) -> list[dict]:
    """Seeded draws from the grid, each value on its own."""
    rng = random.Random(seed)
    return [{name: rng.choice(values) for name, values in SEARCH_GRID.items()} for _ in range(draws)]


def search_settings(train: DataFrame, key: list[str], settings: list[dict], trees: int = SEARCH_TREES,
                    folds: int = SEARCH_FOLDS) -> list[float | None]:
    """Mean R squared of each setting over walk-forward folds of ``train``; all fits grow side by side.

    ``train`` needs ``x``, ``y``, ``weight`` and a ``position`` from 0.  Fold i learns from the rows before
    its test block only.  Folds without rows, or whose labels don't vary, don't count.
    """
    m = train.count()
    block = m // (folds + 1)
    first = m - folds * block
    part = F.when(F.col("position") < first, 0).otherwise(1 + F.floor((F.col("position") - first) / max(block, 1)))
    fits = [Fit(Setting(trees=trees, **setting), frozenset(range(k + 1)), frozenset({k + 1})) for setting in settings for k in range(folds)]
    quality = [r2 for _, r2 in fit_boosted_trees(train.withColumn("part", part.cast("int")), fits, key)]
    each = [[x for x in quality[k : k + folds] if x is not None] for k in range(0, len(quality), folds)]
    return [sum(x) / len(x) if x else None for x in each]


def boosting_rows(spark: SparkSession, root: str) -> DataFrame:
    """Train rows as the booster reads them."""
    train, _ = train_test(spark, root)
    return train.select(*KEY, "position", feature_array().alias("x"), F.col("pts").cast("double").alias("y"), "weight", F.lit(0).alias("part"))


SEARCH_COLUMNS = ("draw int, num_leaves int, learning_rate double, max_depth int, min_child_samples int, subsample double, "
                  "colsample double, reg_alpha double, reg_lambda double, mean_r2 double, best boolean")


def boosted_random_search(spark: SparkSession, root: str) -> DataFrame:
    """Score 80 drawn settings on walk-forward folds, refit the best on all train rows with 1,000 trees and save it."""
    rows = boosting_rows(spark, root).persist()
    settings = drawn_settings()
    quality = search_settings(rows, KEY, settings)
    best = max(range(len(settings)), key=lambda k: (quality[k] is not None, quality[k] or 0.0, -k))
    (model, _), = fit_boosted_trees(rows, [Fit(Setting(trees=BOOSTED_TREES, **settings[best]))], KEY)
    rows.unpersist()
    path = f"{bundle_dir(spark, root)}/boosted"
    model.save(spark, path)
    save_json(spark, f"{path}_inputs", {"version": feature_version(spark, root), "features": MODEL_FEATURES, "setting": settings[best]})
    found = [(k, *setting.values(), quality[k], k == best) for k, setting in enumerate(settings)]
    return spark.createDataFrame(found, SEARCH_COLUMNS)


def fit_boosted(spark: SparkSession, root: str) -> BoostedTrees:
    """The boosted points model on all train rows, weighted by recency, with the best setting of the search.

    The saved model is taken only if it was fitted to the present state of the feeds.
    """
    path = f"{bundle_dir(spark, root)}/boosted"
    if not (stored(spark, f"{path}_inputs") and load_json(spark, f"{path}_inputs")["version"] == feature_version(spark, root)):
        boosted_random_search(spark, root)
    return BoostedTrees.load(spark, path)


def saved_boosted(spark: SparkSession, root: str) -> BoostedTrees:
    """The saved model for scoring, whatever it was fitted to; fitted first if there is none."""
    path = f"{bundle_dir(spark, root)}/boosted"
    return BoostedTrees.load(spark, path) if stored(spark, f"{path}_inputs") else fit_boosted(spark, root)


def boosted_points_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree forecast on the 70 features, for the test rows."""
    model = fit_boosted(spark, root)
    _, test = train_test(spark, root)
    return test.select(*KEY, "pts", model.score(feature_array()).alias("prediction"))


def boosted_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importances of the boosted model (summing to 1) with the ten largest flagged."""
    shares = fit_boosted(spark, root).importance(len(MODEL_FEATURES))
    rows = [(f, float(v)) for f, v in zip(MODEL_FEATURES, shares)]
    top = {f for f, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:10]}
    return spark.createDataFrame([(f, v, f in top) for f, v in rows], "feature string, importance double, top_ten boolean")


# ---------------------------------------------------------------- blend and bundle

def stacked_points_model(spark: SparkSession, root: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge blend of the linear and boosted forecasts, fitted on 80% of the test rows; saved."""
    lin = linear_points_model(spark, root).withColumnRenamed("prediction", "p_linear")
    boo = boosted_points_model(spark, root).select(*KEY, F.col("prediction").alias("p_boosted"))
    both = random_split(lin.join(boo, KEY), KEY, 42)
    fit_rows = both.where(F.col("split") == "train")
    stats = sufficient_statistics(fit_rows, ["p_linear", "p_boosted"], "pts")
    b, w = solve(stats["_all"], alpha)
    held = both.where(F.col("split") == "test").withColumn(
        "prediction", linear_prediction(["p_linear", "p_boosted"], b, w))
    m = forecast_metrics(held, "pts", "prediction").first()
    blend = {"weight_linear": float(w[0]), "weight_boosted": float(w[1]), "intercept": float(b)}
    save_json(spark, f"{bundle_dir(spark, root)}/blend", blend)
    return spark.createDataFrame([(blend["weight_linear"], blend["weight_boosted"], blend["intercept"],
                                   m["r2"], m["mse"])],
                                 "weight_linear double, weight_boosted double, intercept double, r2 double, mse double")


def save_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Save a small record as a one-row JSON table."""
    spark.createDataFrame([(json.dumps(payload),)], "payload string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def save_linear(spark: SparkSession, root: str) -> None:
    features, b, w = linear_fit(spark, root, 0.0)
    save_json(spark, f"{bundle_dir(spark, root)}/linear", {"features": features, "intercept": b, "weights": w})
    features, b, w = linear_fit(spark, root, RIDGE_ALPHA)
    save_json(spark, f"{bundle_dir(spark, root)}/ridge", {"features": features, "intercept": b, "weights": w})


def regression_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and score every points model; returns the metrics report (also written)."""
    _, test = train_test(spark, root)
    save_linear(spark, root)
    rows = []
    features, b, w = linear_fit(spark, root, 0.0)
    rows += _metric_rows("linear", test.withColumn("prediction", linear_prediction(features, b, w)))
    features, b, w = linear_fit(spark, root, RIDGE_ALPHA)
    rows += _metric_rows("ridge", test.withColumn("prediction", linear_prediction(features, b, w)))
    cv = ridge_cross_validation(spark, root).where(F.col("fold") == "mean").first()["r2"]
    rows.append(("points", "ridge", "cv_r2", cv))
    boosted = fit_boosted(spark, root)
    rows += _metric_rows("boosted", test.withColumn("prediction", boosted.score(feature_array())))
    stack = stacked_points_model(spark, root).first()
    rows += [("points", "stacked", "r2", stack["r2"]), ("points", "stacked", "mse", stack["mse"])]
    report = spark.createDataFrame(rows, "market string, model string, metric string, value double")
    path = f"{bundle_dir(spark, root)}/metrics"
    report.write.mode("overwrite").parquet(path)
    check_reload(spark, root, test)
    return spark.read.parquet(path)


def _metric_rows(model: str, scored: DataFrame) -> list[tuple]:
    m = forecast_metrics(scored, "pts", "prediction").first()
    return [("points", model, "r2", m["r2"]), ("points", model, "mse", m["mse"])]


def check_reload(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Saved models must predict what the fitted ones do."""
    linear = load_json(spark, f"{bundle_dir(spark, root)}/linear")
    features, b, w = linear_fit(spark, root, 0.0)
    if linear["weights"] != w or linear["intercept"] != b:
        raise AssertionError("saved linear model differs from the fitted one")
    reloaded = BoostedTrees.load(spark, f"{bundle_dir(spark, root)}/boosted")
    fitted = fit_boosted(spark, root)
    diff = rows.agg(F.max(F.abs(fitted.score(feature_array()) - reloaded.score(feature_array())))).first()[0]
    if diff is not None and diff > 1e-9:
        raise AssertionError("reloaded boosted model predicts differently")


def point_forecasts(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Saved linear and boosted forecasts of aligned scoring rows; missing features raise an error."""
    bundle = bundle_dir(spark, root)
    if not stored(spark, f"{bundle}/linear"):
        save_linear(spark, root)
    linear = load_json(spark, f"{bundle}/linear")
    missing = [f for f in MODEL_FEATURES + linear["features"] if f not in rows.columns]
    if missing:
        raise ValueError(f"scoring rows lack model features: {missing}")
    boosted = saved_boosted(spark, root)
    return rows.withColumn("pts_boosted_model", boosted.score(feature_array())).withColumn(
        "pts_linear_model", linear_prediction(linear["features"], linear["intercept"], linear["weights"]))


def batch_point_predictions(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's slate scored with the saved points models."""
    rows = aligned_wide(slate_features(spark, root, run_date))
    return point_forecasts(spark, root, rows).select("game_date", "player_id", "pts_linear_model",
                                                     "pts_boosted_model")
